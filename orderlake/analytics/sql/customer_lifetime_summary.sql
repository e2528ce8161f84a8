WITH spending AS (
    SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_sales,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM orders
    GROUP BY ALL
),
tastes AS (
    SELECT customer_id, count(*) AS products,
           first(product_id ORDER BY revenue DESC, product_id) AS top_product
    FROM (SELECT customer_id, product_id, sum(revenue) AS revenue FROM sold GROUP BY ALL)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, email, state, coalesce(order_count, 0) AS order_count,
       coalesce(total_sales, 0) AS total_sales, coalesce(products, 0) AS distinct_products,
       first_order_date, last_order_date, top_product
FROM current_customers LEFT JOIN spending USING (customer_id) LEFT JOIN tastes USING (customer_id)
