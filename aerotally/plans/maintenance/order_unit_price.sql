SELECT DISTINCT order_id, qty, total_price,
       (((total_price * 10000)::HUGEINT // nullif(qty, 0))::DECIMAL(30, 0) * 0.0001)::DECIMAL(19, 4)
           AS unit_price
FROM part_orders
