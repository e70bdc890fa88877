SELECT new_id AS service_request_number, line_id, v['plane'] AS plane,
       v['priority']::SMALLINT AS priority, v['maintenance_level']::SMALLINT AS maintenance_level,
       v['description'] AS description, v['creation_dt']::DATE AS creation_dt,
       v['resolution_dt']::DATE AS resolution_dt
FROM {{lines_accepted_alone}}
WHERE target_table = 'service_requests'
