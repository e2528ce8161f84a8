SELECT customer_id, concat_ws(' ', first_name, last_name) AS customer_name, state, region,
       registration_date, (DATE '2025-01-01' - registration_date)::INTEGER AS tenure
FROM records LEFT JOIN state_regions USING (state)
