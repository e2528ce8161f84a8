SELECT order_id, customer_id, order_date, total_amount, row_number() OVER earlier AS order_number,
       (order_date - lag(order_date) OVER earlier)::INTEGER AS days_since_previous,
       sum(total_amount) OVER earlier AS running_sales
FROM current_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW earlier AS (PARTITION BY customer_id ORDER BY order_date, order_id)
