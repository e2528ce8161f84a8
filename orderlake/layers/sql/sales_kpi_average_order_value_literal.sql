SELECT average_order_value FROM literal_sales_kpis
