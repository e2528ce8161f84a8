SELECT average_quantity_per_order FROM order_kpis
