SELECT * FROM product_revenue
