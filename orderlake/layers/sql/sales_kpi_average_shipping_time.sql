SELECT average_shipping_time FROM sales_kpis
