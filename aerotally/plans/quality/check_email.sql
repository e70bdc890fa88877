SELECT line_id, batch_id, value AS email
FROM {{converted_values}}
WHERE column_name = 'email' AND fails_check
