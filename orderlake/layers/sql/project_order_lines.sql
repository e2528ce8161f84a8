SELECT order_id, customer_id, item.product_id AS Product_id, item.quantity, item.unit_price,
       order_date, shipping_date, status, total_amount
FROM raw_items
