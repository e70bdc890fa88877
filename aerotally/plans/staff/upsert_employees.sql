SELECT employee_id, change_id, changed_at, home_airport, f_name, l_name, start_dt,
       upper(rtrim(job_code, ' ')) AS job_code
FROM {{winning_changes}}
