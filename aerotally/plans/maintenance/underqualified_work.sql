SELECT service_request_number, employee_id,
       r.maintenance_level AS required_level, w.maintenance_level AS worker_level,
       count(*) AS task_count
FROM {{converted_lines}}
JOIN service_requests r ON service_request_number = v['service_request']::BIGINT
JOIN (FROM maintenance_workers UNION ALL FROM {{unenrolled_workers}}) w
  ON employee_id = v['maintenance_worker']::BIGINT
WHERE target_table = 'maintenance_tasks' AND worker_level < required_level
GROUP BY ALL
