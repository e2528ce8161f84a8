WITH monthly AS (
    SELECT state, date_trunc('month', order_date)::DATE AS order_month,
           sum(total_amount) AS total_sales
    FROM placed_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, m.total_sales AS previous_month_sales, y.total_sales AS previous_year_sales,
       if(m.total_sales > 0, (now.total_sales - m.total_sales) / m.total_sales, NULL)
           AS month_growth,
       if(y.total_sales > 0, (now.total_sales - y.total_sales) / y.total_sales, NULL) AS year_growth
FROM monthly now
LEFT JOIN monthly m ON m.state IS NOT DISTINCT FROM now.state
                   AND m.order_month = now.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.state IS NOT DISTINCT FROM now.state
                   AND y.order_month = now.order_month - INTERVAL 12 MONTHS
