WITH children(child_table, child_column, target_table, row_key) AS (
    SELECT 'flights', 'plane', 'planes', plane FROM flights
    UNION ALL SELECT 'flights', 'origin', 'airports', origin FROM flights
    UNION ALL SELECT 'flights', 'destination', 'airports', destination FROM flights
    UNION ALL SELECT 'service_requests', 'plane', 'planes', plane FROM service_requests
    UNION ALL SELECT 'employee_changes', 'home_airport', 'airports', home_airport
              FROM (SELECT DISTINCT * FROM employee_changes)
    UNION ALL SELECT 'reservations', 'customer', 'customer_accounts', customer FROM reservations
    UNION ALL SELECT 'tickets', 'flight', 'flights', flight FROM (SELECT DISTINCT * FROM tickets)
    UNION ALL SELECT 'tickets', 'reservation', 'reservations', reservation
              FROM (SELECT DISTINCT * FROM tickets)
    UNION ALL SELECT 'flight_crew', 'flight', 'flights', flight
              FROM (SELECT DISTINCT * FROM flight_crew)
    UNION ALL SELECT 'flight_crew', 'crew_id', 'employees', crew_id
              FROM (SELECT DISTINCT * FROM flight_crew)
    UNION ALL SELECT 'part_orders', 'service_request', 'service_requests', service_request
              FROM (SELECT DISTINCT * FROM part_orders)
    UNION ALL SELECT 'maintenance_workers', 'employee_id', 'employees', employee_id
              FROM maintenance_workers
)
SELECT child_table, child_column, row_key AS missing_key, count(*) AS child_rows
FROM children ANTI JOIN {{stored_keys}} USING (target_table, row_key)
WHERE row_key IS NOT NULL
GROUP BY ALL
