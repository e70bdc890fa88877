WITH days AS (
    SELECT employee_id, departure_dt_tm::DATE AS duty_date, count(*) AS flight_count,
           sum(greatest(duration, 0))::BIGINT AS day_minutes
    FROM {{crew_assignments}} JOIN {{flight_duration}} USING (flight_number)
    GROUP BY ALL
)
SELECT d.*, sum(e.day_minutes)::BIGINT AS minutes_28_days
FROM days d
JOIN days e
  ON e.employee_id = d.employee_id AND e.duty_date BETWEEN d.duty_date - 27 AND d.duty_date
GROUP BY ALL
