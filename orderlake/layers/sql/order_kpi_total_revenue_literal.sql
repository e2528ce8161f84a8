SELECT total_revenue FROM literal_order_kpis
