SELECT total_customers FROM customer_kpis
