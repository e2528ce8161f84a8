SELECT 'bronze_orders' AS table_name, 'bronze' AS layer, count(*) AS row_count,
       NULL::DECIMAL(38, 2) AS control_total
FROM order_docs
UNION ALL SELECT 'bronze_customers', 'bronze', count(*), NULL FROM customer_docs
UNION ALL SELECT 'silver_orders', 'silver', count(*), sum(total_amount) FROM literal_lines
UNION ALL SELECT 'silver_customers', 'silver', count(*), NULL FROM records
UNION ALL SELECT 'customer_orders', 'silver', count(*), sum(total_amount)
          FROM literal_lines JOIN records USING (customer_id)
UNION ALL SELECT 'gold_orders_analytics', 'gold', count(*), sum(total_revenue)
          FROM literal_order_kpis, (SELECT DISTINCT status FROM literal_lines)
UNION ALL SELECT 'gold_sales_metrics', 'gold', greatest(count(*), 1), sum(total_revenue_by_product)
          FROM literal_product_revenue
