WITH contents AS (
    SELECT service_request, part_nsn, count(*) OVER (PARTITION BY part_nsn) AS baskets
    FROM part_orders
    GROUP BY service_request, part_nsn
)
SELECT a.part_nsn AS nsn_a, b.part_nsn AS nsn_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT service_request) FROM part_orders)
           / (a.baskets * b.baskets)
           AS lift
FROM contents a JOIN contents b ON a.service_request = b.service_request AND a.part_nsn < b.part_nsn
GROUP BY a.part_nsn, b.part_nsn, a.baskets, b.baskets
HAVING together >= 3
