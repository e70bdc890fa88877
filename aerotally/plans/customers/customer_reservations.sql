SELECT DISTINCT customer_id, reservation_id, ticket_number, price, f_name, l_name,
       plane, manufacturer, planes.model,
       origin, departure_terminal, departure_gate, destination, arrival_terminal, arrival_gate,
       departure_dt_tm, arrival_dt_tm, duration, km AS distance_km
FROM {{reserved_seats}}
JOIN tickets USING (ticket_number)
JOIN {{measured_flights}} USING (flight_number, plane)
JOIN {{flight_duration}} USING (flight_number)
JOIN planes ON registration_number = plane
