SELECT grouping(region, year, status)::INTEGER AS rollup_level, region, year, status,
       count(*) AS order_count, sum(total_amount) AS total_sales,
       avg(total_amount) AS average_order_value, count(DISTINCT customer_id) AS customers
FROM (SELECT *, year(order_date)::INTEGER AS year FROM placed_orders)
GROUP BY CUBE (region, year, status)
HAVING count(*) > 0
