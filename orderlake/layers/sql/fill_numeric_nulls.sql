SELECT order_id, customer_id, item.product_id AS Product_id, coalesce(item.quantity, 0) AS quantity,
       if(NOT isnan(item.unit_price), item.unit_price, 0) AS unit_price,
       read_date(order_date) AS order_date, read_date(shipping_date) AS shipping_date,
       status, if(NOT isnan(total_amount), total_amount, 0) AS total_amount
FROM raw_items
