SELECT *
FROM order_kpis, (SELECT status, count(*) AS shipment_status_count FROM orders GROUP BY ALL)
