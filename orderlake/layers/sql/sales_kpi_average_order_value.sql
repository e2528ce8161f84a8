SELECT average_order_value FROM sales_kpis
