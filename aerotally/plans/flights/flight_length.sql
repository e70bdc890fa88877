SELECT flight_number, km FROM {{measured_flights}}
