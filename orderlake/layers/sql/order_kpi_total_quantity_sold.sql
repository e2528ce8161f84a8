SELECT total_quantity_sold FROM order_kpis
