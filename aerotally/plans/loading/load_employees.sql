SELECT new_id AS employee_id, line_id, v['home_airport'] AS home_airport, v['f_name'] AS f_name,
       v['l_name'] AS l_name, v['start_dt']::DATE AS start_dt, v['job_code'] AS job_code,
       v['job_code'] IS NOT DISTINCT FROM 'M'
           AND new_id NOT IN (SELECT w.employee_id FROM maintenance_workers w) AS enrolled
FROM {{lines_accepted_alone}}
WHERE target_table = 'employees'
