SELECT average_items_per_order FROM sales_kpis
