SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       sum(total_amount) AS total_sales, count(DISTINCT order_id) AS total_orders
FROM orders
GROUP BY ALL
