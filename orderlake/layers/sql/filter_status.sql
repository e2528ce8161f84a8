SELECT * FROM orders WHERE status = 'Shipped'
