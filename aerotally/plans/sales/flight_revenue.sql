SELECT flight_number, plane, origin, destination, km AS route_length,
       departure_dt_tm, arrival_dt_tm, tickets_sold, revenue
FROM {{measured_flights}} JOIN {{flight_bookings}} USING (flight_number, departure_dt_tm)
WHERE arrival_dt_tm < '2024-06-01 12:00'
