SELECT total_orders FROM literal_order_kpis
