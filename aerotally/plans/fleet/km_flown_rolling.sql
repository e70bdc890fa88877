SELECT a.flight_number, a.plane, count(*) AS flights_in_year, coalesce(sum(b.km), 0) AS km_in_year
FROM {{trailing_years}} a
JOIN {{measured_flights}} b
  ON b.plane = a.plane AND b.arrival_dt_tm BETWEEN a.year_start AND a.arrival_dt_tm
GROUP BY ALL
