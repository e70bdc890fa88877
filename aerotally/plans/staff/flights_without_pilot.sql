SELECT flight_number, departure_dt_tm, count(DISTINCT crew_id) AS crew_count
FROM flights LEFT JOIN flight_crew ON flight = flight_number
GROUP BY ALL
HAVING bool_or(pilot) IS NOT TRUE
