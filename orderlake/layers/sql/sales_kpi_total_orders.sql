SELECT total_orders FROM sales_kpis
