SELECT *, sum(quantity) OVER (
    PARTITION BY order_id, customer_id, order_date, shipping_date, status, total_amount
)::BIGINT AS item_count
FROM (
    SELECT DISTINCT order_id, customer_id, item.product_id AS Product_id,
           coalesce(item.quantity, 0) AS quantity, read_money(item.unit_price) AS unit_price,
           read_date(order_date) AS order_date, read_date(shipping_date) AS shipping_date,
           status, read_money(total_amount) AS total_amount
    FROM (SELECT *, unnest(if(len(items) > 0, items, [NULL])) AS item FROM final_order_docs)
)
