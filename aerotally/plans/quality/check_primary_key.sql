SELECT line_id, l.target_table, l.row_key, s.row_key IS NOT NULL AS in_store,
       min(line_id) OVER (PARTITION BY l.target_table, l.row_key) AS first_line_id
FROM {{converted_lines}} l
LEFT JOIN {{stored_keys}} s ON s.target_table = l.target_table AND s.row_key = l.row_key
WHERE l.row_key IS NOT NULL
QUALIFY in_store OR first_line_id < line_id
