WITH sides AS (
    SELECT false AS is_after, * FROM orders
    UNION
    SELECT true, order_id, customer_id, read_date(order_date), read_date(shipping_date), status,
           read_money(total_amount)
    FROM final_order_docs
)
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       sum(if(is_after, 0, total_amount)) AS sales_before,
       sum(if(is_after, total_amount, 0)) AS sales_after,
       count(DISTINCT order_id) FILTER (NOT is_after) AS orders_before,
       count(DISTINCT order_id) FILTER (is_after) AS orders_after
FROM sides
GROUP BY ALL
HAVING sales_before <> sales_after OR orders_before <> orders_after
