SELECT DISTINCT ticket_number, flight, price, reservation,
       birth_dt AS new_key_dob, NULL::DATE AS old_key_dob
FROM tickets
