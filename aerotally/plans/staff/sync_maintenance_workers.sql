SELECT *, false AS added FROM maintenance_workers
UNION
SELECT employee_id, 1::SMALLINT, true
FROM employee_changes ANTI JOIN maintenance_workers USING (employee_id)
WHERE upper(rtrim(job_code, ' ')) = 'M'
