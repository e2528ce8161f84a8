SELECT total_sales FROM sales_kpis
