WITH kept AS (
    SELECT oid, step, changed_at, doc.status
    FROM order_steps
    WHERE doc IS NOT NULL AND change_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY oid ORDER BY step)
    QUALIFY row_number() OVER earlier = 1
         OR doc.status IS DISTINCT FROM lag(doc.status) OVER earlier
),
moves AS (
    SELECT oid, status AS from_status, lead(status) OVER later AS to_status,
           epoch(lead(changed_at) OVER later - changed_at) / 3600 AS hours
    FROM kept
    WINDOW later AS (PARTITION BY oid ORDER BY step)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT oid) AS documents,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves
WHERE hours IS NOT NULL
GROUP BY ALL
