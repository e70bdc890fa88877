WITH reports AS (
    SELECT r.service_request_number, r.plane, r.creation_dt, max(o.resolution_dt) AS last_repair_dt
    FROM service_requests r
    LEFT JOIN service_requests o
      ON o.plane = r.plane AND o.resolution_dt < r.creation_dt
     AND o.service_request_number <> r.service_request_number
    GROUP BY ALL
)
SELECT service_request_number, r.plane, last_repair_dt,
       count(flight_number) AS flight_count, coalesce(sum(km), 0) AS km
FROM reports r
LEFT JOIN {{measured_flights}} f
  ON f.plane = r.plane AND arrival_dt_tm < creation_dt
 AND arrival_dt_tm >= coalesce(last_repair_dt, '-infinity'::DATE)
GROUP BY ALL
