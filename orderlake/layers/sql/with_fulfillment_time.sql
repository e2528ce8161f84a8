SELECT *, (shipping_date - order_date)::INTEGER AS fulfillment_time FROM orders
