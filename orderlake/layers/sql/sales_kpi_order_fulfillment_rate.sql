SELECT order_fulfillment_rate FROM sales_kpis
