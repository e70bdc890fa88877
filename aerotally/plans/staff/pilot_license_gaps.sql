WITH ratings AS (
    SELECT DISTINCT v['pilot_id']::BIGINT AS holder,
           lower(rtrim(v['manufacturer'], ' ')) AS make, lower(rtrim(v['model'], ' ')) AS mark
    FROM {{converted_lines}}
    WHERE target_table = 'licenses' AND make IS NOT NULL AND mark IS NOT NULL
)
SELECT DISTINCT crew_id AS employee_id, flight_number, manufacturer, model,
       (SELECT count(*) FROM ratings WHERE holder = crew_id) AS licensed_models
FROM flight_crew JOIN flights ON flight_number = flight JOIN planes ON registration_number = plane
WHERE pilot AND NOT EXISTS (
    FROM ratings
    WHERE holder = crew_id
      AND make = lower(rtrim(manufacturer, ' ')) AND mark = lower(rtrim(model, ' ')))
