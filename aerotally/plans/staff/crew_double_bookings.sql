WITH duties AS (FROM {{crew_assignments}} WHERE departure_dt_tm < arrival_dt_tm)
SELECT a.employee_id, a.flight_number, a.arrival_dt_tm,
       first(b.flight_number ORDER BY b.departure_dt_tm, b.flight_number) AS next_flight,
       min(b.departure_dt_tm) AS next_departure
FROM duties a
JOIN duties b
  ON b.employee_id = a.employee_id AND b.departure_dt_tm < a.arrival_dt_tm
 AND (b.departure_dt_tm, b.flight_number) > (a.departure_dt_tm, a.flight_number)
GROUP BY ALL
