SELECT average_order_value FROM literal_order_kpis
