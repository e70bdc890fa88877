WITH parents(parent_table, value) AS (
    SELECT target_table, row_key FROM {{stored_keys}}
    UNION SELECT target_table, row_key FROM {{converted_lines}}
    UNION SELECT target_table, new_id::VARCHAR FROM {{assign_identity}}
)
SELECT line_id, column_name, target_table, parent_table, value AS missing_key
FROM {{converted_values}} ANTI JOIN parents USING (parent_table, value)
WHERE parent_table IS NOT NULL AND value IS NOT NULL
