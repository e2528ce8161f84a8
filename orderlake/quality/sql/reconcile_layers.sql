WITH traced AS (
    SELECT *, (SELECT count(*) FROM records WHERE records.customer_id = o.customer_id) AS partners
    FROM (
        SELECT order_id, customer_id, order_date, shipping_date, status,
               total_amount::DECIMAL(38, 2) AS amount, count(*) AS copies
        FROM clean_docs
        GROUP BY ALL
    ) o
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       sum(copies)::BIGINT AS documents, sum(copies * amount) AS document_amount,
       count(*) AS order_count, sum(amount) AS order_amount,
       count(*) FILTER (partners = 0) AS unmatched_orders,
       sum(if(partners = 0, amount, 0)) AS unmatched_amount,
       sum(partners)::BIGINT AS detail_rows, sum(partners * amount) AS detail_amount
FROM traced
GROUP BY ALL
