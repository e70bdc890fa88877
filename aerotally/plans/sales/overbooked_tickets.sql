SELECT ticket_number, flight_number,
       row_number() OVER (PARTITION BY flight_number ORDER BY ticket_number) AS seat_no,
       capacity, count(*) OVER (PARTITION BY flight_number) AS tickets_sold
FROM {{flight_manifest}} JOIN flights USING (flight_number)
JOIN planes ON registration_number = plane
QUALIFY seat_no > capacity
