SELECT * FROM literal_product_revenue
