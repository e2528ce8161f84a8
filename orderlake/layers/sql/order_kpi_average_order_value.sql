SELECT average_order_value FROM order_kpis
