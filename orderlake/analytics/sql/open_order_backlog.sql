WITH counted AS (
    SELECT * FROM orders
    WHERE shipping_date >= order_date
       OR (order_date IS NOT NULL AND shipping_date IS NULL AND status IN ('Pending', 'Processing'))
),
calendar AS (
    SELECT unnest(generate_series(
        min(order_date), max(coalesce(shipping_date, order_date)), INTERVAL 1 DAY
    ))::DATE AS backlog_date
    FROM counted
),
paired AS (
    SELECT *, order_date IS NOT NULL AND shipping_date IS DISTINCT FROM backlog_date AS is_open
    FROM calendar LEFT JOIN counted
        ON backlog_date BETWEEN order_date AND coalesce(shipping_date, DATE '9999-12-31')
)
SELECT backlog_date, count(*) FILTER (order_date = backlog_date) AS placed,
       count(*) FILTER (shipping_date = backlog_date) AS shipped,
       count(*) FILTER (is_open) AS open_orders, sum(if(is_open, total_amount, 0)) AS open_amount,
       avg(backlog_date - order_date) FILTER (is_open) AS mean_age_days
FROM paired
GROUP BY ALL
