WITH posts AS (
    SELECT employee_id, changed_at, home_airport, upper(rtrim(job_code, ' ')) AS job_code
    FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_id DESC) = 1
),
moves AS (
    SELECT * FROM posts
    WINDOW career AS (PARTITION BY employee_id ORDER BY changed_at)
    QUALIFY home_airport IS DISTINCT FROM lag(home_airport) OVER career
         OR job_code IS DISTINCT FROM lag(job_code) OVER career
)
SELECT employee_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at) AS valid_to,
       home_airport, job_code
FROM moves
