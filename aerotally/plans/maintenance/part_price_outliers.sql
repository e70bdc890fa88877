WITH purchases AS (
    SELECT DISTINCT order_id, part_nsn, vendor_id, unit_price
    FROM part_orders JOIN {{order_unit_price}} USING (order_id, qty, total_price)
    WHERE qty > 0 AND total_price > 0
),
medians AS (
    SELECT part_nsn, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM purchases
    GROUP BY part_nsn
    HAVING count(*) >= 5
)
SELECT * FROM purchases JOIN medians USING (part_nsn)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
