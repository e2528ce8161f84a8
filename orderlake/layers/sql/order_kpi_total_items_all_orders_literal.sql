SELECT total_items_all_orders FROM literal_order_kpis
