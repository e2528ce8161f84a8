SELECT total_orders FROM order_kpis
