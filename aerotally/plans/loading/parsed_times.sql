SELECT line_id, target_table, column_name, text, value::TIMESTAMP AS value
FROM {{converted_values}}
WHERE kind IN ('date', 'time') AND NOT omitted AND text IS NOT NULL
