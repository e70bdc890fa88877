SELECT DISTINCT ticket_number, f_name, l_name,
       birth_dt AS decrypted_dob, NULL::DATE AS wrong_key_dob
FROM tickets
