WITH loaded AS MATERIALIZED (FROM {{line_outcomes}} WHERE accepted),
all_airports AS (
    FROM airports UNION ALL BY NAME
    SELECT v['iata_code'] AS iata_code, v['lat']::DOUBLE AS lat, v['lon']::DOUBLE AS lon
    FROM loaded WHERE target_table = 'airports'
),
all_flights AS (
    FROM flights UNION ALL BY NAME
    SELECT new_id AS flight_number, v['origin'] AS origin, v['destination'] AS destination,
           v['departure_dt_tm']::TIMESTAMP AS departure_dt_tm,
           v['arrival_dt_tm']::TIMESTAMP AS arrival_dt_tm
    FROM loaded WHERE target_table = 'flights'
),
all_tickets AS (
    FROM tickets UNION ALL BY NAME
    SELECT new_id AS ticket_number, v['flight']::BIGINT AS flight,
           v['price']::DECIMAL(19, 4) AS price
    FROM loaded WHERE target_table = 'tickets'
)
SELECT flight_number, route_length, tickets_sold, revenue
FROM (
    WITH airports AS (FROM all_airports), flights AS (FROM all_flights),
         tickets AS (FROM all_tickets)
    FROM {{flight_revenue}}
)
