SELECT region, count(*) AS order_count, sum(total_amount) AS total_sales,
       avg(total_amount) AS average_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (
    SELECT DISTINCT order_id, customer_id, read_date(order_date) AS order_date,
           read_date(shipping_date) AS shipping_date, status,
           read_money(total_amount) AS total_amount
    FROM inserts
)
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN state_regions USING (state)
GROUP BY ALL
