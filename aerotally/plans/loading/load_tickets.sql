SELECT new_id AS ticket_number, line_id, flight, price, f_name, l_name, birth_dt, reservation
FROM {{lines_accepted_alone}} JOIN {{typed_lines}} USING (line_id)
