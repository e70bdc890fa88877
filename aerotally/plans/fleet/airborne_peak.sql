-- The number in the air can only peak at a take-off or at the midnight that opens the day.
WITH spans AS (
    SELECT departure_dt_tm AS up, arrival_dt_tm AS down FROM flights WHERE up < down
),
moments AS (
    SELECT up AS moment FROM spans
    UNION
    SELECT unnest(generate_series(date_trunc('day', up)::TIMESTAMP, down, INTERVAL 1 DAY))
    FROM spans
)
SELECT moment::DATE AS flight_date, count(*) AS peak_airborne, moment AS peak_at
FROM moments JOIN spans ON up <= moment AND moment < down
GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY flight_date ORDER BY peak_airborne DESC, moment) = 1
