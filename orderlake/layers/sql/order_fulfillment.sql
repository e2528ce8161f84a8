SELECT *, (shipping_date - order_date)::INTEGER AS fulfillment_time,
       coalesce(status = 'Shipped', false) AS is_shipped,
       coalesce(status IN ('Shipped', 'Completed'), false) AS is_fulfilled
FROM counted_orders
