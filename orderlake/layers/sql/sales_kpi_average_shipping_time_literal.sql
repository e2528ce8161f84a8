SELECT average_shipping_time FROM literal_sales_kpis
