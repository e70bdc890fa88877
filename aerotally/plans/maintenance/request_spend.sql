SELECT service_request_number, plane, resolution_dt,
       count(*) AS order_count, sum(total_price)::DECIMAL(29, 4) AS spend
FROM service_requests
JOIN (SELECT DISTINCT * FROM part_orders) ON service_request = service_request_number
GROUP BY ALL
