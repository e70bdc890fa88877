SELECT new_id AS flight_number, line_id, v['plane'] AS plane, v['origin'] AS origin,
       v['departure_dt_tm']::TIMESTAMP AS departure_dt_tm,
       v['departure_terminal'] AS departure_terminal, v['departure_gate'] AS departure_gate,
       v['destination'] AS destination, v['arrival_dt_tm']::TIMESTAMP AS arrival_dt_tm,
       v['arrival_terminal'] AS arrival_terminal, v['arrival_gate'] AS arrival_gate
FROM {{lines_accepted_alone}}
WHERE target_table = 'flights'
