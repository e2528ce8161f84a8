SELECT order_id,
       first_value(order_id) OVER (
           PARTITION BY customer_id, order_date, total_amount, list_sort([
               (item.product_id, coalesce(item.quantity, 0), read_money(item.unit_price))
               FOR item IN items
           ])
           ORDER BY oid
       ) AS original_order_id,
       customer_id, order_date, total_amount
FROM current_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND len(items) > 0
QUALIFY order_id <> original_order_id
