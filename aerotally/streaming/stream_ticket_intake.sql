WITH faults AS (
    SELECT line_id, bool_or(is_missing) AS lacks, list(misfit) AS misfits
    FROM {{converted_values}}
    GROUP BY line_id
),
judged AS (
    SELECT *, CASE WHEN len(field_values) > 6 THEN 'surplus'
                   WHEN lacks THEN 'missing'
                   WHEN list_contains(misfits, 'type') THEN 'type'
                   WHEN list_contains(misfits, 'length') THEN 'length'
                   WHEN flight NOT IN (SELECT flight_number FROM flights) THEN 'no_flight'
                   WHEN reservation IS NOT NULL
                    AND reservation NOT IN (SELECT reservation_id FROM reservations)
                   THEN 'no_reservation'
                   ELSE 'stored' END AS status
    FROM {{typed_lines}} JOIN faults USING (line_id) JOIN load_lines USING (line_id)
)
SELECT line_id, status, flight, price, reservation FROM judged WHERE status = 'stored'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'stored'
