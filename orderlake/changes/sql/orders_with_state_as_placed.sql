WITH spans AS (
    SELECT oid, doc.customer_id, doc.address.state, changed_at AS since,
           lead(changed_at) OVER (PARTITION BY oid ORDER BY step) AS ended
    FROM customer_steps
)
SELECT doc_oid, order_id, customer_id, placed_at,
       last(state ORDER BY oid)
           FILTER (coalesce(since <= placed_at, true) AND coalesce(ended > placed_at, true))
           AS state_then,
       last(state ORDER BY oid) FILTER (ended IS NULL) AS state_now
FROM first_inserts LEFT JOIN spans USING (customer_id)
GROUP BY ALL
