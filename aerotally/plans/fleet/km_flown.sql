SELECT registration_number AS plane,
       coalesce(sum(km) FILTER (arrival_dt_tm BETWEEN '2023-06-01 12:00' AND '2024-06-01 12:00'), 0)
           AS km_flown
FROM planes LEFT JOIN {{measured_flights}} ON plane = registration_number
GROUP BY registration_number
