SELECT line_id, batch_id, v['flight']::BIGINT AS flight, v['price']::DECIMAL(19, 4) AS price,
       v['f_name'] AS f_name, v['l_name'] AS l_name, v['birth_dt']::DATE AS birth_dt,
       v['reservation']::BIGINT AS reservation
FROM {{converted_lines}}
WHERE target_table = 'tickets'
