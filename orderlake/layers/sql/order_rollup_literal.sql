SELECT order_id, sum(total_amount) AS order_total, sum(quantity)::BIGINT AS order_quantity,
       sum(item_count)::DECIMAL(38, 0) AS total_items
FROM literal_lines
GROUP BY ALL
