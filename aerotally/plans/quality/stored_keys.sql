SELECT 'airports' AS target_table, iata_code AS row_key FROM airports
UNION SELECT 'customer_accounts', customer_id::VARCHAR FROM customer_accounts
UNION SELECT 'planes', registration_number FROM planes
UNION SELECT 'employees', employee_id::VARCHAR FROM employee_changes
UNION SELECT 'flights', flight_number::VARCHAR FROM flights
UNION SELECT 'reservations', reservation_id::VARCHAR FROM reservations
UNION SELECT 'service_requests', service_request_number::VARCHAR FROM service_requests
UNION SELECT 'tickets', ticket_number::VARCHAR FROM tickets
UNION SELECT 'maintenance_workers', employee_id::VARCHAR FROM maintenance_workers
UNION SELECT 'part_orders', order_id::VARCHAR FROM part_orders
UNION SELECT 'flight_crew', crew_id || '/' || flight FROM flight_crew
