SELECT total_orders FROM literal_sales_kpis
