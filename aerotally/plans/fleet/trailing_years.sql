SELECT flight_number, plane, origin, destination, arrival_dt_tm,
       arrival_dt_tm - INTERVAL 1 YEAR AS year_start
FROM flights
WHERE arrival_dt_tm <= '2024-06-01 12:00'
