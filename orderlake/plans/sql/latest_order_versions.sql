SELECT * EXCLUDE (oid, items, document_count), oid, document_count FROM current_orders
