SELECT customer_id, sum(total_amount) AS total_sales, count(DISTINCT order_id) AS total_orders
FROM orders
GROUP BY ALL
