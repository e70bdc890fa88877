-- One row per line: its converted values, its own key, and whether it is faulty in itself.
SELECT line_id, batch_id, target_table, map(list(column_name), list(value)) AS v,
       CASE WHEN target_table IN ('airports', 'planes', 'spares', 'maintenance_workers')
            THEN max(value) FILTER (value_no = 1)
            WHEN target_table = 'flight_crew'
            THEN max(value) FILTER (value_no = 1) || '/' || max(value) FILTER (value_no = 2)
       END AS row_key,
       bool_or(is_missing OR misfit IS NOT NULL OR fails_check)
           OR max(len(field_values)) > count(*) AS is_faulty
FROM {{converted_values}} JOIN load_lines USING (line_id, batch_id, target_table)
GROUP BY line_id, batch_id, target_table
