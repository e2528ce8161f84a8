SELECT total_quantity_sold FROM sales_kpis
