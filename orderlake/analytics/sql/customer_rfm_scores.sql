SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
           count(*) AS frequency, sum(total_amount) AS monetary
    FROM orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
