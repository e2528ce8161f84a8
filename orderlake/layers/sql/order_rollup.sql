SELECT * FROM counted_orders
