SELECT order_id, customer_id, item.product_id AS Product_id, item.quantity, item.unit_price,
       read_date(order_date) AS order_date, read_date(shipping_date) AS shipping_date,
       status, total_amount
FROM raw_items
