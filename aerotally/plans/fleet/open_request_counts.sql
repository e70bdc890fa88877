SELECT registration_number AS plane, count(service_request_number) AS number_open_srs
FROM planes LEFT JOIN {{unresolved_requests}} ON plane = registration_number
GROUP BY registration_number
