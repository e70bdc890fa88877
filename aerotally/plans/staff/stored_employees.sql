SELECT employee_id, home_airport, f_name, l_name, start_dt, job_code FROM {{winning_changes}}
