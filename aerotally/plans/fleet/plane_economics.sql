WITH earned AS (
    SELECT plane, count(*) AS flights, sum(revenue) AS takings
    FROM {{flights_landed}} JOIN {{flight_bookings}} USING (flight_number)
    GROUP BY plane
)
SELECT plane, coalesce(flights, 0) AS flight_count, km_flown,
       coalesce(takings, 0)::DECIMAL(29, 4) AS revenue, repair_costs,
       (revenue - repair_costs)::DECIMAL(29, 4) AS margin,
       repair_costs / nullif(km_flown, 0) AS cost_per_km
FROM {{km_flown}} JOIN {{repair_costs}} USING (plane) LEFT JOIN earned USING (plane)
