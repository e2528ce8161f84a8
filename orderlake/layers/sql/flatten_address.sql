SELECT customer_id, email, first_name, last_name, phone, address.*, registration_date
FROM customer_docs
