SELECT average_quantity_per_order FROM literal_order_kpis
