SELECT flight_number, plane, count(*) AS open_requests, max(priority) AS max_priority,
       min(creation_dt) AS oldest_creation_dt
FROM flights JOIN service_requests USING (plane)
WHERE creation_dt <= departure_dt_tm::DATE
  AND (resolution_dt IS NULL OR resolution_dt > departure_dt_tm::DATE)
GROUP BY ALL
