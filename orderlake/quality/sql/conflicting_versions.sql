WITH order_values AS (
    SELECT order_id AS business_id, count(*) AS versions,
           count(DISTINCT [COLUMNS(* EXCLUDE (order_id))])
    FROM orders
    GROUP BY order_id
),
customer_values AS (
    SELECT customer_id AS business_id, count(*) AS versions,
           count(DISTINCT [COLUMNS(* EXCLUDE (customer_id))])
    FROM records
    GROUP BY customer_id
)
SELECT collection, business_id, versions, string_agg(name, ',' ORDER BY name) AS differing_fields
FROM (
    SELECT 'orders' AS collection, *
    FROM (UNPIVOT order_values ON COLUMNS(* EXCLUDE (business_id, versions)))
    UNION ALL
    SELECT 'customers', *
    FROM (UNPIVOT customer_values ON COLUMNS(* EXCLUDE (business_id, versions)))
)
WHERE business_id IS NOT NULL AND value > 1
GROUP BY ALL
