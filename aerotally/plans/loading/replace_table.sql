SELECT DISTINCT * FROM part_orders
