WITH RECURSIVE routes AS MATERIALIZED (
    SELECT * FROM {{route_distance}} WHERE origin <> destination AND km IS NOT NULL
),
paths(origin, destination, shortest_km, fewest_legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, km, 1 FROM routes
    UNION ALL
    SELECT origin, destination, least(km, shortest_km), least(legs, fewest_legs)
    FROM (
        SELECT p.origin, r.destination,
               min(p.shortest_km + r.km) AS km, min(p.fewest_legs) + 1 AS legs
        FROM paths p JOIN routes r ON r.origin = p.destination AND r.destination <> p.origin
        GROUP BY ALL
    )
    LEFT JOIN recurring.paths USING (origin, destination)
    WHERE shortest_km IS NULL OR km < shortest_km
)
SELECT * FROM paths
