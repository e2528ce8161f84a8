WITH ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank,
           sum(revenue) OVER best_first AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(revenue) AS revenue FROM sold GROUP BY ALL)
    WHERE product_id IS NOT NULL AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (total), cumulative_revenue / total AS cumulative_share,
       CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * total THEN 'A'
            WHEN 100 * (cumulative_revenue - revenue) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
