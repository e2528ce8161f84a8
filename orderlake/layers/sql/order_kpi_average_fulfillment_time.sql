SELECT average_fulfillment_time FROM order_kpis
