WITH RECURSIVE links(table_name, row_key, column_name, parent_table, parent_key) AS MATERIALIZED (
    SELECT 'flights', flight_number::VARCHAR, 'plane', 'planes', plane FROM flights
    UNION SELECT 'flights', flight_number, 'origin', 'airports', origin FROM flights
    UNION SELECT 'flights', flight_number, 'destination', 'airports', destination FROM flights
    UNION SELECT 'service_requests', service_request_number, 'plane', 'planes', plane
          FROM service_requests
    UNION SELECT 'employees', employee_id, 'home_airport', 'airports', home_airport
          FROM {{stored_employees}}
    UNION SELECT 'reservations', reservation_id, 'customer', 'customer_accounts', customer
          FROM reservations
    UNION SELECT 'tickets', ticket_number, 'flight', 'flights', flight FROM tickets
    UNION SELECT 'tickets', ticket_number, 'reservation', 'reservations', reservation FROM tickets
    UNION SELECT 'flight_crew', crew_id || '/' || flight, 'flight', 'flights', flight
          FROM flight_crew
    UNION SELECT 'flight_crew', crew_id || '/' || flight, 'crew_id', 'employees', crew_id
          FROM flight_crew
    UNION SELECT 'part_orders', order_id, 'service_request', 'service_requests', service_request
          FROM part_orders
    UNION SELECT 'maintenance_workers', employee_id, 'employee_id', 'employees', employee_id
          FROM maintenance_workers
),
broken AS (
    SELECT table_name, links.row_key, column_name, parent_key, 'absent' AS cause
    FROM links ANTI JOIN {{stored_keys}} s ON target_table = parent_table AND s.row_key = parent_key
    WHERE parent_key IS NOT NULL
    UNION
    SELECT l.table_name, l.row_key, l.column_name, l.parent_key, 'quarantined'
    FROM links l JOIN broken b ON b.table_name = l.parent_table AND b.row_key = l.parent_key
)
FROM broken
