SELECT flight_number, tickets_sold, revenue
FROM {{flight_bookings}} JOIN {{flight_phases}} USING (flight_number)
WHERE phase = 'completed'
