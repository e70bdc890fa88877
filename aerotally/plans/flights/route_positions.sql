SELECT origin, destination,
       o.lat AS origin_lat, o.lon AS origin_lon,
       d.lat AS destination_lat, d.lon AS destination_lon
FROM (SELECT DISTINCT origin, destination FROM flights)
LEFT JOIN {{airport_positions}} o ON o.iata_code = origin
LEFT JOIN {{airport_positions}} d ON d.iata_code = destination
