SELECT flight_number, arrival_dt_tm,
       CASE WHEN arrival_dt_tm < '2024-06-01 12:00' THEN 'completed' ELSE 'upcoming' END AS phase
FROM flights
WHERE arrival_dt_tm <> '2024-06-01 12:00'
