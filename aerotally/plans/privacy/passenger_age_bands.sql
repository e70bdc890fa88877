SELECT date_trunc('month', departure_dt_tm)::DATE AS departure_month,
       CASE WHEN birth_dt > departure_dt_tm::DATE THEN -1
            ELSE (strftime(departure_dt_tm, '%Y%m%d')::INTEGER
                  - strftime(birth_dt, '%Y%m%d')::INTEGER)
                 // 100000 * 10 END AS age_band,
       count(*) AS tickets_sold, sum(price)::DECIMAL(29, 4) AS revenue
FROM (SELECT DISTINCT * FROM tickets) JOIN flights ON flight_number = flight
GROUP BY ALL
