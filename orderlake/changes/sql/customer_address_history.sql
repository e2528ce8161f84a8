WITH watched AS (
    SELECT *, if(doc IS NULL, NULL, to_json([
        doc.customer_id, doc.address.street, doc.address.city, doc.address.state, doc.address.zip
    ])) AS held
    FROM customer_steps
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY oid ORDER BY step)
),
ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY oid ORDER BY step) AS valid_to FROM watched
)
SELECT oid, row_number() OVER (PARTITION BY oid ORDER BY step)::INTEGER AS version,
       doc.customer_id, doc.address.street, doc.address.city, doc.address.state, doc.address.zip,
       changed_at AS valid_from, valid_to
FROM ended
WHERE doc IS NOT NULL
