SELECT first_registration_date, latest_registration_date FROM customer_kpis
