SELECT DISTINCT customer AS customer_id, reservation_id, ticket_number, flight_number, plane, model
FROM tickets, reservations, flights, planes
WHERE reservation_id = reservation AND flight_number = flight AND registration_number = plane
