SELECT average_fulfillment_time FROM literal_order_kpis
