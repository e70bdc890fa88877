WITH identities(target_table, column_name) AS (VALUES
    ('customer_accounts', 'customer_id'), ('part_vendors', 'vendor_id'),
    ('employees', 'employee_id'), ('flights', 'flight_number'), ('reservations', 'reservation_id'),
    ('service_requests', 'service_request_number'), ('tickets', 'ticket_number'),
    ('part_orders', 'order_id'), ('licenses', 'license_number'), ('maintenance_tasks', 'task_id')
),
declared AS (
    SELECT target_table AS table_name, column_name,
           row_number() OVER (PARTITION BY target_table ORDER BY value_no)::INTEGER AS column_no
    FROM (SELECT *, 0 AS value_no FROM identities UNION ALL BY NAME FROM {{line_layouts}})
),
stored(table_name, content) AS (
    SELECT 'airports', to_json(t) FROM airports t
    UNION SELECT 'customer_accounts', to_json(t) FROM customer_accounts t
    UNION SELECT 'planes', to_json(t) FROM planes t
    UNION SELECT 'employees', to_json(t) FROM {{stored_employees}} t
    UNION SELECT 'flights', to_json(t) FROM flights t
    UNION SELECT 'reservations', to_json(t) FROM reservations t
    UNION SELECT 'service_requests', to_json(t) FROM service_requests t
    UNION SELECT 'tickets', to_json(t) FROM tickets t
    UNION SELECT 'maintenance_workers', to_json(t) FROM maintenance_workers t
    UNION SELECT 'part_orders', to_json(t) FROM part_orders t
    UNION SELECT 'flight_crew', to_json(t) FROM flight_crew t
)
SELECT table_name, column_name, column_no, count(content) AS row_count,
       count(*) FILTER (json_type(content, column_name) = 'NULL') AS null_count
FROM declared LEFT JOIN stored USING (table_name)
GROUP BY ALL
