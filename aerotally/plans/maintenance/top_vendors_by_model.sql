SELECT manufacturer, model, year(resolution_dt)::INTEGER AS resolution_year, vendor_id,
       count(*) AS order_count, sum(total_price)::DECIMAL(29, 4) AS spend,
       rank() OVER (PARTITION BY manufacturer, model, resolution_year ORDER BY spend DESC)::INTEGER
           AS spend_rank
FROM (SELECT DISTINCT * FROM part_orders)
JOIN service_requests ON service_request_number = service_request
JOIN planes ON registration_number = plane
WHERE resolution_dt IS NOT NULL
GROUP BY manufacturer, model, resolution_year, vendor_id
QUALIFY spend_rank <= 5
