SELECT total_items_all_orders FROM order_kpis
