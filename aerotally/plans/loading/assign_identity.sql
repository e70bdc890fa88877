SELECT line_id, target_table,
       last_key + row_number() OVER (PARTITION BY target_table ORDER BY line_id) AS new_id
FROM load_lines JOIN {{last_keys}} USING (target_table)
