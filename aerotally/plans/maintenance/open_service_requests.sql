SELECT plane, count(*) AS number_open_srs, max(priority) AS max_priority
FROM {{unresolved_requests}}
GROUP BY plane
