SELECT customer_id, * EXCLUDE (customer_id), concat_ws(' ', first_name, last_name) AS Customer_name
FROM literal_lines JOIN records USING (customer_id)
