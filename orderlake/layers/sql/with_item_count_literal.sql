SELECT * EXCLUDE (has_items), sum(quantity) OVER ()::BIGINT AS item_count
FROM all_lines
WHERE has_items
