SELECT DISTINCT customer_id, email, reservation_id, ticket_number, price
FROM customer_accounts
LEFT JOIN reservations ON customer = customer_id
LEFT JOIN tickets ON reservation = reservation_id
