WITH odometers AS (
    SELECT plane, sum(km) AS km
    FROM {{measured_flights}}
    WHERE arrival_dt_tm BETWEEN '1800-01-01' AND '2024-06-01 12:00'
    GROUP BY plane
)
SELECT planes.*, coalesce(km, 0) AS km_flown, origin, destination, departs, arrives,
       coalesce(number_open_srs, 0) AS number_open_srs, max_priority
FROM planes
LEFT JOIN odometers ON odometers.plane = registration_number
LEFT JOIN {{next_flight}} legs ON legs.plane = registration_number
LEFT JOIN {{open_service_requests}} faults ON faults.plane = registration_number
