SELECT line_id, batch_id, value AS uom
FROM {{converted_values}}
WHERE column_name = 'uom' AND fails_check
