WITH centred AS (
    SELECT order_id, customer_id, total_amount,
           quantile_disc(total_amount, 0.5) OVER (PARTITION BY customer_id) AS median_amount,
           total_amount::DECIMAL(38, 2) - median_amount AS difference
    FROM current_orders
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) >= 10
)
SELECT * EXCLUDE (difference),
       quantile_disc(abs(difference), 0.5) OVER (PARTITION BY customer_id) AS median_deviation,
       difference / median_deviation AS score
FROM centred
QUALIFY median_deviation > 0 AND abs(difference) > 10 * median_deviation
