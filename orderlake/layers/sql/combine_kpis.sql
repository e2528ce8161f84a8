SELECT * FROM order_kpis, customer_kpis
