SELECT status, count(*) AS shipment_status_count FROM literal_lines GROUP BY ALL
