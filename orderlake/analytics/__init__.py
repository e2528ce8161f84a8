"""Reports beyond the gold tables: trends, products, baskets, customers and shipping."""
