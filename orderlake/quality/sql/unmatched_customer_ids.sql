SELECT customer_id, 'unknown_customer' AS problem, count(*) AS order_count,
       sum(total_amount) AS total_sales
FROM orders ANTI JOIN customer_docs USING (customer_id)
GROUP BY ALL
UNION ALL
SELECT customer_id, 'no_orders', 0, 0 FROM current_customers ANTI JOIN orders USING (customer_id)
