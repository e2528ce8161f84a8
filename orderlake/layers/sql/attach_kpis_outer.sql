SELECT * FROM sales_kpis LEFT JOIN product_revenue ON true
