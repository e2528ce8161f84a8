SELECT DISTINCT customer_id, email, first_name, last_name, phone, address.*,
       read_date(registration_date) AS registration_date
FROM final_customer_docs
