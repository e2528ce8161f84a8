SELECT state, year,
       row_number() OVER (PARTITION BY state, year ORDER BY revenue DESC, product_id)::INTEGER
           AS sales_rank,
       product_id, revenue, units
FROM (
    SELECT state, year(order_date)::INTEGER AS year, product_id,
           sum(revenue) AS revenue, sum(quantity)::BIGINT AS units
    FROM sold LEFT JOIN current_customers USING (customer_id)
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
