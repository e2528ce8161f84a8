SELECT average_tenure FROM customer_kpis
