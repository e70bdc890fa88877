-- Every line is judged against the keys that the pass before accepted. References are at most
-- four tables deep, so the fourth pass has settled every table.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT * REPLACE (is_faulty OR line_id IN (SELECT line_id FROM {{check_primary_key}})
                      AS is_faulty)
    FROM {{converted_lines}} LEFT JOIN {{last_keys}} USING (target_table)
),
needs AS MATERIALIZED (
    SELECT line_id, parent_table, value
    FROM {{converted_values}} ANTI JOIN {{stored_keys}} s
      ON s.target_table = parent_table AND s.row_key = value
    WHERE parent_table IS NOT NULL AND value IS NOT NULL
      AND NOT (parent_table = 'maintenance_workers'
               AND value IN (SELECT employee_id::VARCHAR FROM {{maintenance_employees}}))
),
passes(pass, line_id, is_invalid, accepted, new_id) AS (
    SELECT 0, line_id, true, false, NULL::BIGINT FROM lines
    UNION ALL
    (
        WITH offered(parent_table, value) AS (
            SELECT unnest(CASE WHEN v['job_code'] = 'M' THEN [target_table, 'maintenance_workers']
                               ELSE [target_table] END),
                   coalesce(new_id::VARCHAR, row_key)
            FROM passes JOIN lines USING (line_id)
            WHERE accepted
        ),
        judged AS (
            SELECT pass, lines.*, is_faulty OR line_id IN (
                       SELECT line_id FROM needs ANTI JOIN offered USING (parent_table, value)
                   ) AS bad
            FROM passes JOIN lines USING (line_id)
            WHERE pass < 4
        )
        SELECT pass + 1, line_id, bad, good,
               CASE WHEN good
                    THEN last_key + row_number()
                        OVER (PARTITION BY target_table, good ORDER BY line_id)
               END
        FROM (SELECT *, NOT bool_or(bad) OVER (PARTITION BY target_table, batch_id) AS good
              FROM judged)
    )
)
SELECT line_id, batch_id, target_table, v, is_invalid, accepted, new_id
FROM passes JOIN lines USING (line_id)
WHERE pass = 4
