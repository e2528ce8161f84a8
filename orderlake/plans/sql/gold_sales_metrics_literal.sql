SELECT * FROM literal_sales_kpis LEFT JOIN literal_product_revenue ON true
