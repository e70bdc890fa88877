SELECT line_id, batch_id, value AS job_code
FROM {{converted_values}}
WHERE column_name = 'job_code' AND fails_check
