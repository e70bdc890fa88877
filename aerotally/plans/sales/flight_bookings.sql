SELECT flight_number, departure_dt_tm,
       coalesce(sold, 0) AS tickets_sold, coalesce(takings, 0)::DECIMAL(29, 4) AS revenue
FROM flights
LEFT JOIN (
    SELECT flight AS flight_number, count(*) AS sold, sum(price) AS takings
    FROM (SELECT DISTINCT * FROM tickets)
    GROUP BY flight
) USING (flight_number)
