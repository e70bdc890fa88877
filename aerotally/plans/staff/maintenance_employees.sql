SELECT * FROM {{stored_employees}} WHERE upper(rtrim(job_code, ' ')) = 'M'
