SELECT * FROM (
    SELECT *, placed_at + INTERVAL 168 HOURS AS deadline,
           (SELECT min(changed_at) FROM order_changes c
            WHERE c.doc_oid = o.doc_oid AND changed_at >= placed_at
              AND (operation_type = 'delete'
                   OR full_document.status IN ('Shipped', 'Completed', 'Cancelled'))) AS closed_at
    FROM first_inserts o
)
WHERE deadline < (SELECT max(changed_at) FROM order_changes)
  AND (closed_at IS NULL OR closed_at > deadline)
