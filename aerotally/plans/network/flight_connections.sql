SELECT a.flight_number, count(b.flight_number) AS connections,
       count(DISTINCT b.destination) AS onward_airports,
       first(b.flight_number ORDER BY b.departure_dt_tm, b.flight_number) AS first_connection
FROM flights a
LEFT JOIN flights b
  ON b.origin = a.destination AND b.destination <> a.origin AND b.flight_number <> a.flight_number
 AND b.departure_dt_tm >= a.arrival_dt_tm + INTERVAL 45 MINUTE
 AND b.departure_dt_tm <= a.arrival_dt_tm + INTERVAL 4 HOUR
GROUP BY a.flight_number
