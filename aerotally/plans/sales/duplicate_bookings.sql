SELECT ticket_number, flight AS flight_number, price,
       min(ticket_number) OVER (
           PARTITION BY flight, lower(rtrim(f_name, ' ')), lower(rtrim(l_name, ' ')), birth_dt
       ) AS first_ticket
FROM (SELECT DISTINCT * FROM tickets)
QUALIFY first_ticket < ticket_number
