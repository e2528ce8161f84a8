SELECT region, sum(total_amount) AS total_sales, count(DISTINCT order_id) AS total_orders,
       avg(total_amount) AS average_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_details
GROUP BY ALL
