WITH results(routine, argument, id) AS (
    SELECT 'customer_reservations', customer_id, ticket_number
    FROM customer_accounts LEFT JOIN {{reserved_seats}} USING (customer_id)
    UNION ALL
    SELECT 'flight_manifest', flight_number, ticket_number
    FROM flights LEFT JOIN {{flight_manifest}} USING (flight_number)
    UNION ALL
    SELECT 'crew_assignments', employee_id, flight_number
    FROM {{stored_employees}} LEFT JOIN {{crew_assignments}} USING (employee_id)
)
SELECT routine, argument, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM results
GROUP BY ALL
