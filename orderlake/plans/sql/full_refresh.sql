SELECT 'bronze_orders' AS table_name, 'bronze' AS layer, count(*) AS row_count,
       NULL::DECIMAL(38, 2) AS control_total
FROM order_docs
UNION ALL SELECT 'bronze_customers', 'bronze', count(*), NULL FROM customer_docs
UNION ALL SELECT 'silver_orders', 'silver', count(*), sum(total_amount) FROM lines
UNION ALL SELECT 'silver_customers', 'silver', count(*), NULL FROM records
UNION ALL SELECT 'customer_orders', 'silver', count(*), sum(total_amount)
          FROM lines JOIN records USING (customer_id)
UNION ALL SELECT 'gold_orders_analytics', 'gold', count(*), sum(total_revenue)
          FROM order_kpis, (SELECT DISTINCT status FROM orders)
UNION ALL SELECT 'gold_sales_metrics', 'gold', greatest(count(*), 1), sum(total_revenue_by_product)
          FROM product_revenue
UNION ALL SELECT 'gold_customer_kpis', 'gold', 1, NULL
UNION ALL SELECT 'gold_order_details', 'gold', count(*), sum(total_amount) FROM order_details
UNION ALL SELECT 'gold_regional_sales', 'gold', count(DISTINCT [region]), sum(total_amount)
          FROM order_details
UNION ALL SELECT 'sales_by_customer', 'gold', count(DISTINCT [customer_id]), sum(total_amount)
          FROM orders
UNION ALL SELECT 'sales_trend_monthly', 'gold', count(DISTINCT [date_trunc('month', order_date)]),
                 sum(total_amount)
          FROM orders
UNION ALL SELECT 'sales_trend_yearly', 'gold', count(DISTINCT [year(order_date)]), sum(total_amount)
          FROM orders
