WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS sales_date
    FROM orders
),
daily AS (
    SELECT sales_date, count(order_date) AS order_count,
           coalesce(sum(total_amount), 0) AS total_sales
    FROM calendar LEFT JOIN orders ON order_date = sales_date
    GROUP BY ALL
),
active AS (
    SELECT order_date + age::INTEGER AS sales_date, count(DISTINCT customer_id) AS customers
    FROM orders, range(28) ages(age)
    GROUP BY ALL
)
SELECT daily.*,
       sum(total_sales) OVER (ORDER BY sales_date ROWS 6 PRECEDING) AS sales_7d,
       sum(total_sales) OVER (ORDER BY sales_date ROWS 27 PRECEDING) AS sales_28d,
       sum(total_sales) OVER (PARTITION BY year(sales_date) ORDER BY sales_date) AS sales_ytd,
       coalesce(customers, 0) AS customers_28d
FROM daily LEFT JOIN active USING (sales_date)
