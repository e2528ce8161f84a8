SELECT total_sales FROM literal_sales_kpis
