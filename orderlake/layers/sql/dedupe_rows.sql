SELECT DISTINCT * EXCLUDE (has_items) FROM all_lines
