SELECT employee_id, start_dt, date_diff('month', start_dt, DATE '2024-06-01')::INTEGER AS tenure
FROM {{stored_employees}}
