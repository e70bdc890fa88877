SELECT target_table, batch_id, count(*) AS line_count,
       count(*) FILTER (is_invalid) AS invalid_lines,
       accepted, min(new_id) AS first_id, max(new_id) AS last_id
FROM {{line_outcomes}}
GROUP BY ALL
