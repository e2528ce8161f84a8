SELECT *, concat_ws(' ', first_name, last_name) AS Customer_name FROM records
