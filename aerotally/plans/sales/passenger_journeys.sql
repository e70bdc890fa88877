WITH legs AS (
    SELECT *, (lower(rtrim(f_name, ' ')), lower(rtrim(l_name, ' ')), birth_dt) AS passenger
    FROM (SELECT DISTINCT * FROM tickets) JOIN flights ON flight_number = flight
),
marked AS (
    SELECT *, (origin = lag(destination) OVER travels
               AND departure_dt_tm - lag(arrival_dt_tm) OVER travels
                   BETWEEN INTERVAL 0 HOUR AND INTERVAL 24 HOUR) IS NOT TRUE AS sets_out
    FROM legs
    WINDOW travels AS (PARTITION BY passenger ORDER BY departure_dt_tm, ticket_number)
),
numbered AS (
    SELECT *, sum(sets_out::INTEGER) OVER travels AS journey, row_number() OVER travels AS place
    FROM marked
    WINDOW travels AS (PARTITION BY passenger ORDER BY departure_dt_tm, ticket_number)
)
SELECT arg_min(ticket_number, place) AS first_ticket, count(*) AS legs,
       arg_min(origin, place) AS origin, arg_min(departure_dt_tm, place) AS departs,
       arg_max(destination, place) AS destination, arg_max(arrival_dt_tm, place) AS arrives,
       sum(price)::DECIMAL(29, 4) AS fare
FROM numbered
GROUP BY passenger, journey
