SELECT customer_id,
       (SELECT count(*) FROM customer_docs d WHERE d.customer_id = c.customer_id)
           AS documents_removed,
       (SELECT count(*) FROM records r WHERE r.customer_id = c.customer_id) AS records_removed,
       (SELECT count(*) FROM records r JOIN lines USING (customer_id)
        WHERE r.customer_id = c.customer_id) AS rows_blanked
FROM current_customers c ANTI JOIN final_customer_docs USING (customer_id)
