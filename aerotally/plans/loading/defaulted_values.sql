SELECT line_id, target_table, column_name, value
FROM {{converted_values}}
WHERE omitted AND text IS NOT NULL
