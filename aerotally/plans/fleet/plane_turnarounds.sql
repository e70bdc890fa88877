SELECT flight_number, plane,
       lag(flight_number) OVER rotation AS previous_flight,
       date_diff('minute', date_trunc('minute', lag(arrival_dt_tm) OVER rotation),
                 date_trunc('minute', departure_dt_tm)) AS ground_minutes,
       origin <> lag(destination) OVER rotation AS moved
FROM flights
WINDOW rotation AS (PARTITION BY plane ORDER BY departure_dt_tm, flight_number)
