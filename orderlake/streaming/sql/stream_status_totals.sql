SELECT status, count(*) AS documents, sum(read_money(total_amount)) AS total_sales
FROM final_order_docs
GROUP BY ALL
