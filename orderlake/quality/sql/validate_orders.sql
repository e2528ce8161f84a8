WITH verdicts AS (
    SELECT _id.oid, order_id,
           coalesce(order_id, '') = '' AS missing_order_id,
           coalesce(customer_id, '') = '' AS missing_customer_id,
           coalesce(status, '') = '' AS missing_status,
           read_date(order_date) IS NULL AS bad_order_date,
           shipping_date IS NOT NULL AND read_date(shipping_date) IS NULL AS bad_shipping_date,
           read_date(shipping_date) < read_date(order_date) AS shipped_before_ordered,
           status IN ('Shipped', 'Completed') AND shipping_date IS NULL AS fulfilled_without_date,
           coalesce(len(items), 0) = 0 AS no_items,
           len(items) > len([
               item FOR item IN items
               IF item.product_id IS NOT NULL AND item.quantity >= 1
                  AND isfinite(item.unit_price) AND item.unit_price >= 0
           ]) AS bad_item,
           NOT coalesce(isfinite(total_amount) AND total_amount >= 0, false) AS bad_total
    FROM order_docs
)
SELECT oid, order_id, rule_name
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (oid, order_id)) INTO NAME rule_name VALUE broken)
WHERE broken
