SELECT line_id, target_table, column_name, text, value
FROM {{converted_values}}
WHERE kind IN ('bit', 'tiny', 'small', 'int', 'big', 'money') AND NOT omitted AND text IS NOT NULL
