SELECT grain,
       CASE WHEN grain >= 1 THEN f.origin ELSE '*' END AS origin,
       CASE WHEN grain >= 2 THEN f.destination ELSE '*' END AS destination,
       CASE WHEN grain = 3 THEN strftime(arrival_dt_tm, '%Y-%m') ELSE '*' END AS arrival_month,
       count(*) AS flight_count,
       coalesce(sum(capacity), 0)::BIGINT AS seats,
       sum(f.tickets_sold)::BIGINT AS tickets_sold,
       sum(f.revenue)::DECIMAL(29, 4) AS revenue,
       coalesce(sum(f.tickets_sold * route_length), 0) AS passenger_km,
       sum(f.tickets_sold) / nullif(sum(capacity), 0) AS load_factor
FROM {{flight_revenue}} f LEFT JOIN planes ON registration_number = plane,
     (VALUES (0), (1), (2), (3)) AS grains(grain)
GROUP BY 1, 2, 3, 4
