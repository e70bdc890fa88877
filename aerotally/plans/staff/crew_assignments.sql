SELECT DISTINCT crew_id AS employee_id, flight_number, origin, destination,
       departure_dt_tm, arrival_dt_tm, pilot
FROM flight_crew JOIN flights ON flight_number = flight
