-- Definitions that the statements in every sql/ folder may use.
-- read_date and read_money are shorthands that orderlake.catalog spells out.
WITH
clean_docs AS (
    SELECT _id.oid AS oid, order_id, customer_id, read_date(order_date) AS order_date,
           read_date(shipping_date) AS shipping_date, status,
           read_money(total_amount) AS total_amount, items
    FROM order_docs
),
orders AS (
    SELECT DISTINCT * EXCLUDE (oid, items) FROM clean_docs
),
current_orders AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS document_count
    FROM clean_docs
    WHERE order_id IS NOT NULL
    QUALIFY oid = max(oid) OVER (PARTITION BY order_id)
),
raw_items AS (
    SELECT _id.oid AS oid, * EXCLUDE (_id, items),
           unnest(CASE WHEN len(items) > 0 THEN items ELSE [NULL] END) AS item,
           coalesce(len(items) > 0, false) AS has_items
    FROM order_docs
),
all_lines AS (
    SELECT order_id, customer_id, item.product_id AS Product_id,
           coalesce(item.quantity, 0) AS quantity, read_money(item.unit_price) AS unit_price,
           read_date(order_date) AS order_date, read_date(shipping_date) AS shipping_date,
           status, read_money(total_amount) AS total_amount, has_items
    FROM raw_items
),
lines AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY order_id, customer_id, order_date, shipping_date, status, total_amount
    )::BIGINT AS item_count
    FROM (SELECT DISTINCT * EXCLUDE (has_items) FROM all_lines)
),
sold AS (
    SELECT customer_id, Product_id AS product_id, order_date, quantity,
           quantity * unit_price::DECIMAL(38, 2) AS revenue
    FROM lines
),
literal_lines AS (
    SELECT DISTINCT * EXCLUDE (has_items), sum(quantity) OVER ()::BIGINT AS item_count
    FROM all_lines
    WHERE has_items
),
counted_orders AS (
    SELECT DISTINCT * EXCLUDE (Product_id, quantity, unit_price) FROM lines
),
records AS (
    SELECT DISTINCT customer_id, email, first_name, last_name, phone, address.street,
           address.city, address.state, address.zip,
           read_date(registration_date) AS registration_date
    FROM customer_docs
),
current_customers AS (
    SELECT customer_id, email, address.state, read_date(registration_date) AS registration_date
    FROM customer_docs
    WHERE customer_id IS NOT NULL
    QUALIFY _id.oid = max(_id.oid) OVER (PARTITION BY customer_id)
),
placed_orders AS (
    SELECT orders.*, state, region
    FROM orders
    LEFT JOIN current_customers USING (customer_id)
    LEFT JOIN state_regions USING (state)
),
order_details AS (
    SELECT counted_orders.*, concat_ws(' ', first_name, last_name) AS customer_name,
           email AS customer_email, state AS region
    FROM counted_orders JOIN records USING (customer_id)
),
order_kpis AS (
    SELECT sum(total_amount) AS total_revenue,
           sum(item_count)::BIGINT AS total_quantity_sold,
           avg(total_amount) AS average_order_value,
           avg(item_count) AS average_quantity_per_order,
           count(DISTINCT order_id) AS total_orders,
           sum(item_count)::BIGINT AS total_items_all_orders,
           avg(shipping_date - order_date) AS average_fulfillment_time
    FROM counted_orders
),
literal_order_kpis AS (
    SELECT sum(total_amount) AS total_revenue,
           sum(quantity)::BIGINT AS total_quantity_sold,
           sum(total_amount) / count(DISTINCT [order_id]) AS average_order_value,
           sum(quantity) / count(DISTINCT [order_id]) AS average_quantity_per_order,
           count(DISTINCT [order_id]) AS total_orders,
           sum(item_count)::DECIMAL(38, 0) AS total_items_all_orders,
           avg(shipping_date - order_date) AS average_fulfillment_time
    FROM literal_lines
),
sales_kpis AS (
    SELECT sum(total_amount) AS total_sales,
           count(DISTINCT order_id) AS total_orders,
           avg(total_amount) AS average_order_value,
           sum(item_count)::BIGINT AS total_quantity_sold,
           avg(item_count) AS average_items_per_order,
           avg(if(status IN ('Shipped', 'Completed'), 100, 0)) AS order_fulfillment_rate,
           avg(shipping_date - order_date) FILTER (status = 'Shipped') AS average_shipping_time
    FROM counted_orders
),
literal_sales AS (
    SELECT *, sum(total_amount) OVER () AS grand_total FROM literal_lines
),
literal_sales_kpis AS (
    SELECT sum(grand_total) AS total_sales,
           count(DISTINCT order_id) AS total_orders,
           sum(grand_total) / nullif(count(DISTINCT order_id), 0) AS average_order_value,
           sum(quantity)::BIGINT AS total_quantity_sold,
           sum(item_count) / nullif(count(DISTINCT order_id), 0) AS average_items_per_order,
           avg(if(status IN ('Shipped', 'Completed'), 100, 0)) AS order_fulfillment_rate,
           avg(shipping_date - order_date) FILTER (status = 'Shipped') AS average_shipping_time
    FROM literal_sales
),
product_revenue AS (
    SELECT product_id, sum(revenue) AS total_revenue_by_product
    FROM sold
    WHERE product_id IS NOT NULL OR quantity <> 0
    GROUP BY ALL
),
literal_product_revenue AS (
    SELECT Product_id AS product_id, sum(grand_total) AS total_revenue_by_product
    FROM literal_sales
    GROUP BY ALL
),
customer_kpis AS (
    SELECT count(DISTINCT customer_id) AS total_customers,
           avg(DATE '2025-01-01' - registration_date) AS average_tenure,
           min(registration_date) AS first_registration_date,
           max(registration_date) AS latest_registration_date
    FROM records
),
basket_members AS (
    SELECT DISTINCT order_id AS basket, item.product_id AS product
    FROM raw_items
    WHERE order_id IS NOT NULL AND item.product_id IS NOT NULL
),
-- Every state of every document in order; doc is null once it is deleted.
order_steps AS (
    SELECT *, rank() OVER (PARTITION BY oid ORDER BY changed_at NULLS FIRST, change_id) AS step
    FROM (
        SELECT DISTINCT doc_oid AS oid, changed_at, change_id,
               if(operation_type = 'delete', NULL, full_document) AS doc
        FROM order_changes
        WHERE operation_type = 'delete' OR full_document IS NOT NULL
        UNION ALL
        SELECT _id.oid, NULL, NULL, struct_pack(*COLUMNS(* EXCLUDE (_id))) FROM order_docs
    )
),
customer_steps AS (
    SELECT *, rank() OVER (PARTITION BY oid ORDER BY changed_at NULLS FIRST, change_id) AS step
    FROM (
        SELECT DISTINCT doc_oid AS oid, changed_at, change_id,
               if(operation_type = 'delete', NULL, full_document) AS doc
        FROM customer_changes
        WHERE operation_type = 'delete' OR full_document IS NOT NULL
        UNION ALL
        SELECT _id.oid, NULL, NULL, struct_pack(*COLUMNS(* EXCLUDE (_id))) FROM customer_docs
    )
),
final_order_docs AS (
    SELECT oid, doc.*, change_id AS last_change_id
    FROM (SELECT * FROM order_steps QUALIFY step = max(step) OVER (PARTITION BY oid))
    WHERE doc IS NOT NULL
),
final_customer_docs AS (
    SELECT oid, doc.*
    FROM (SELECT * FROM customer_steps QUALIFY step = max(step) OVER (PARTITION BY oid))
    WHERE doc IS NOT NULL
),
inserts AS (
    SELECT DISTINCT doc_oid, change_id, changed_at, received_at, full_document.*
    FROM order_changes
    WHERE operation_type = 'insert' AND full_document IS NOT NULL
),
first_inserts AS (
    SELECT doc_oid, order_id, customer_id, changed_at AS placed_at
    FROM inserts
    QUALIFY row_number() OVER (PARTITION BY doc_oid ORDER BY changed_at, change_id) = 1
)
