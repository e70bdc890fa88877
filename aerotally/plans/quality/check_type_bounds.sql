SELECT line_id, value_no, target_table, column_name, misfit AS fault
FROM {{converted_values}}
WHERE misfit IS NOT NULL
UNION ALL
SELECT line_id, unnest(generate_series(width + 1, len(field_values)))::INTEGER,
       target_table, NULL, 'surplus'
FROM load_lines
JOIN (SELECT target_table, count(*) AS width FROM {{line_layouts}} GROUP BY ALL)
    USING (target_table)
