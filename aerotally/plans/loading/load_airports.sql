SELECT v['iata_code'] AS iata_code, line_id, v['name'] AS name, v['street'] AS street,
       v['city'] AS city, v['state'] AS state, v['postal_code'] AS postal_code,
       v['country'] AS country, v['lat']::DOUBLE AS lat, v['lon']::DOUBLE AS lon, 4326 AS srid
FROM {{lines_accepted_alone}}
WHERE target_table = 'airports'
