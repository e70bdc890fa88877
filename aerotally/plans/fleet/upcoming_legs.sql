SELECT plane, origin, destination, departure_dt_tm AS departs, arrival_dt_tm AS arrives
FROM flights
WHERE arrival_dt_tm > '2024-06-01 12:00'
