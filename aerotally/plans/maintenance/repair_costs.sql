SELECT registration_number AS plane,
       coalesce(sum(spend) FILTER (resolution_dt BETWEEN '2023-06-02' AND '2024-06-01'), 0)
           ::DECIMAL(29, 4) AS repair_costs
FROM planes LEFT JOIN {{request_spend}} ON plane = registration_number
GROUP BY registration_number
