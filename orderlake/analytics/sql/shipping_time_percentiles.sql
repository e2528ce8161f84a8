WITH timed AS (
    SELECT state, year(order_date)::INTEGER AS year, (shipping_date - order_date)::INTEGER AS days
    FROM placed_orders
    WHERE status = 'Shipped' AND days IS NOT NULL
)
SELECT state, year, count(*) AS shipped_orders, avg(days) AS mean_days,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_days,
       list(days ORDER BY days)[(90 * count(*) + 99) // 100] AS p90_days,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_days,
       count(*) FILTER (days > 7) AS late_orders
FROM timed
GROUP BY state, year
