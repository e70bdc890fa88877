SELECT * FROM flights JOIN {{flight_duration}} USING (flight_number)
