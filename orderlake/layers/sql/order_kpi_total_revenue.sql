SELECT total_revenue FROM order_kpis
