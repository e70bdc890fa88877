SELECT airport, date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
FROM (SELECT origin AS airport, departure_dt_tm AS moment, true AS leaves FROM flights
      UNION ALL
      SELECT destination, arrival_dt_tm, false FROM flights)
GROUP BY ALL
