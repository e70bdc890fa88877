WITH RECURSIVE usable AS MATERIALIZED (
    SELECT origin, destination, departure_dt_tm AS departs, arrival_dt_tm AS arrives
    FROM flights
    WHERE departs >= '2024-06-01 12:00' AND arrives > departs
      AND origin IN (SELECT iata_code FROM airports)
      AND destination IN (SELECT iata_code FROM airports)
),
landings(origin, destination, arrives, is_direct) AS (
    SELECT origin, destination, arrives, true FROM usable
    UNION
    SELECT l.origin, u.destination, u.arrives, false
    FROM landings l
    JOIN usable u ON u.origin = l.destination AND u.departs >= l.arrives + INTERVAL 45 MINUTE
)
SELECT origin, destination,
       min(arrives) AS earliest_arrival, min(arrives) FILTER (is_direct) AS direct_arrival
FROM landings
WHERE origin <> destination
GROUP BY ALL
