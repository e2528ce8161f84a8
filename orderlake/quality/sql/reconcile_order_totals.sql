SELECT *, total_amount - line_total AS difference
FROM (
    SELECT oid, order_id, count(*)::INTEGER AS line_count, read_money(total_amount) AS total_amount,
           sum(coalesce(item.quantity, 0) * read_money(item.unit_price)::DECIMAL(38, 2))
               AS line_total
    FROM raw_items
    WHERE has_items
    GROUP BY ALL
)
WHERE abs(difference) > 0.01
