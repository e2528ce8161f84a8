SELECT customer_id, * EXCLUDE (customer_id) FROM lines JOIN records USING (customer_id)
