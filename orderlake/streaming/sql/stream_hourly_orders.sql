SELECT date_trunc('hour', changed_at) AS hour_start,
       count(*) FILTER (NOT is_late) AS order_count, sum(if(is_late, 0, amount)) AS total_sales,
       count(*) FILTER (is_late) AS late_orders, sum(if(is_late, amount, 0)) AS late_sales
FROM (
    SELECT changed_at, received_at > changed_at + INTERVAL 24 HOURS AS is_late,
           read_money(total_amount) AS amount
    FROM inserts
)
GROUP BY ALL
