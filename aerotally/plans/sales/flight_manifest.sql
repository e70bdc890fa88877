SELECT DISTINCT flight AS flight_number, ticket_number, f_name, l_name FROM tickets
