WITH tasks AS (
    SELECT v['maintenance_worker'] AS worker,
           v['service_request']::BIGINT AS service_request_number,
           v['tm_spent_in_minutes']::INTEGER AS spent
    FROM {{converted_lines}}
    WHERE target_table = 'maintenance_tasks' AND worker IS NOT NULL AND spent IS NOT NULL
)
SELECT service_request_number, r.plane, (r.resolution_dt - creation_dt)::INTEGER AS days_to_resolve,
       coalesce(s.order_count, 0) AS order_count, coalesce(spend, 0) AS parts_cost,
       count(worker) AS task_count, coalesce(sum(spent), 0)::BIGINT AS labour_minutes,
       count(DISTINCT worker) AS worker_count
FROM service_requests r
LEFT JOIN {{request_spend}} s USING (service_request_number)
LEFT JOIN tasks USING (service_request_number)
GROUP BY ALL
