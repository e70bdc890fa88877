SELECT line_id, column_name, target_table, value::SMALLINT AS bad_value
FROM {{converted_values}}
WHERE kind = 'tiny' AND fails_check
