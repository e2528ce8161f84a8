SELECT average_items_per_order FROM literal_sales_kpis
