SELECT target_table, batch_id,
       first(batch_id) OVER (PARTITION BY target_table, content ORDER BY first_line) AS copy_of,
       len(content) AS line_count
FROM (
    SELECT target_table, batch_id, min(line_id) AS first_line,
           list(field_values ORDER BY field_values) AS content
    FROM load_lines SEMI JOIN {{line_layouts}} USING (target_table)
    GROUP BY ALL
)
QUALIFY copy_of <> batch_id
