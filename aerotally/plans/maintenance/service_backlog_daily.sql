WITH requests AS (
    SELECT priority, creation_dt AS opens,
           CASE WHEN resolution_dt < creation_dt THEN creation_dt ELSE resolution_dt END AS closes
    FROM service_requests
    WHERE creation_dt <= '2024-06-01'
),
days AS (
    SELECT unnest(generate_series(min(opens), DATE '2024-06-01', INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM requests
)
SELECT backlog_date, priority,
       count(*) FILTER (opens = backlog_date) AS opened,
       count(*) FILTER (closes = backlog_date) AS closed,
       count(*) FILTER (opens <= backlog_date AND (closes IS NULL OR closes > backlog_date))
           AS backlog
FROM days, requests
GROUP BY ALL
