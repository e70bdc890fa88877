SELECT v['crew_id']::BIGINT AS crew_id, v['flight']::BIGINT AS flight,
       v['pilot']::BOOLEAN AS pilot, line_id
FROM {{lines_accepted_alone}}
WHERE target_table = 'flight_crew'
