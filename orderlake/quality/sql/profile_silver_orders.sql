WITH shown AS (
    SELECT COLUMNS(* EXCLUDE (item_count))::VARCHAR FROM lines
),
counted AS (
    SELECT lower(name) AS column_name, value, count(*) AS uses,
           (if(name IN ('quantity', 'unit_price', 'total_amount'),
               TRY_CAST(value AS DECIMAL(18, 2)), 0), value) AS position
    FROM (UNPIVOT shown ON COLUMNS(*))
    GROUP BY name, value
),
profiled AS (
    SELECT unnest(['order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'order_date',
                   'shipping_date', 'status', 'total_amount']) AS column_name,
           (SELECT count(*) FROM lines) AS row_count
)
SELECT column_name, row_count, (row_count - coalesce(sum(uses), 0))::BIGINT AS null_count,
       count(value) AS distinct_count,
       first(value ORDER BY position) AS min_value, last(value ORDER BY position) AS max_value,
       first(value ORDER BY uses DESC, position) AS top_value, coalesce(max(uses), 0) AS top_count
FROM profiled LEFT JOIN counted USING (column_name)
GROUP BY column_name, row_count
