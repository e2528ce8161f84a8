SELECT order_fulfillment_rate FROM literal_sales_kpis
