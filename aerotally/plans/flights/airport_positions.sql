SELECT iata_code, lat, lon, 4326 AS srid
FROM airports
WHERE lat BETWEEN -90 AND 90 AND isfinite(lon)
