WITH all_flights AS MATERIALIZED (
    FROM flights UNION ALL BY NAME SELECT * EXCLUDE (line_id) FROM {{load_flights}}
),
all_tickets AS MATERIALIZED (
    SELECT DISTINCT ticket_number, flight FROM tickets
    UNION ALL
    SELECT ticket_number, flight FROM (WITH flights AS (FROM all_flights) FROM {{load_tickets}})
),
coming AS (
    SELECT plane, departure_dt_tm, flight_number
    FROM all_flights
    WHERE arrival_dt_tm > '2024-06-01 12:00'
    QUALIFY departure_dt_tm = min(departure_dt_tm) OVER (PARTITION BY plane)
)
SELECT plane, km_flown, min(departure_dt_tm) AS next_departure,
       count(DISTINCT flight_number) AS next_flights, count(ticket_number) AS next_passengers
FROM (WITH flights AS (FROM all_flights) FROM {{km_flown}})
LEFT JOIN coming USING (plane)
LEFT JOIN all_tickets ON flight = flight_number
GROUP BY plane, km_flown
