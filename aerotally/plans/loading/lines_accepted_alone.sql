-- The lines that load when their table is the only one being loaded, so only stored parents count.
WITH invalid AS (
    SELECT line_id FROM {{converted_lines}} WHERE is_faulty
    UNION SELECT line_id FROM {{check_primary_key}}
    UNION SELECT line_id
          FROM {{converted_values}} ANTI JOIN {{stored_keys}} s
            ON s.target_table = parent_table AND s.row_key = value
          WHERE parent_table IS NOT NULL AND value IS NOT NULL
)
SELECT line_id, target_table, v,
       last_key + row_number() OVER (PARTITION BY target_table ORDER BY line_id) AS new_id
FROM {{converted_lines}}
ANTI JOIN (FROM load_lines SEMI JOIN invalid USING (line_id)) USING (target_table, batch_id)
LEFT JOIN {{last_keys}} USING (target_table)
