SELECT *, coalesce(status IN ('Shipped', 'Completed'), false) AS is_fulfilled FROM orders
