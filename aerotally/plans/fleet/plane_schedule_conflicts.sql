SELECT a.flight_number AS flight_a, b.flight_number AS flight_b, a.plane,
       greatest(a.departure_dt_tm, b.departure_dt_tm) AS overlap_start,
       least(a.arrival_dt_tm, b.arrival_dt_tm) AS overlap_end
FROM flights a JOIN flights b ON a.plane = b.plane AND a.flight_number < b.flight_number
WHERE overlap_start < overlap_end
