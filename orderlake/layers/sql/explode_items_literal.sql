SELECT * EXCLUDE (has_items) FROM raw_items WHERE has_items
