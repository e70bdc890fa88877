SELECT flight_number,
       date_diff('minute', date_trunc('minute', departure_dt_tm),
                 date_trunc('minute', arrival_dt_tm))
           AS duration
FROM flights
