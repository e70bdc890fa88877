SELECT employee_id, 1::SMALLINT AS maintenance_level
FROM {{maintenance_employees}} ANTI JOIN maintenance_workers USING (employee_id)
