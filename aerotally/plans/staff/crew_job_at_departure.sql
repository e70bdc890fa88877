SELECT a.employee_id, flight_number, change_id, home_airport,
       upper(rtrim(c.job_code, ' ')) AS job_code,
       upper(rtrim(c.job_code, ' ')) IS NOT DISTINCT FROM 'F' AS is_flight_crew
FROM {{crew_assignments}} a
LEFT JOIN employee_changes c ON c.employee_id = a.employee_id AND changed_at <= departure_dt_tm
QUALIFY row_number() OVER (
    PARTITION BY a.employee_id, flight_number ORDER BY changed_at DESC, change_id DESC) = 1
