SELECT flights.*, km FROM flights JOIN {{route_distance}} USING (origin, destination)
