-- One row per line and column of its layout, with the converted value as plain text.
WITH texts AS (
    SELECT *, len(field_values) < value_no AS omitted,
           CASE WHEN omitted THEN default_text ELSE field_values[value_no] END AS text,
           trim(text, ' ') AS bare
    FROM load_lines JOIN {{line_layouts}} USING (target_table)
),
readings AS (
    SELECT *,
           CASE WHEN bare SIMILAR TO '[+-]?[0-9]+' THEN try_cast(bare AS BIGINT) END AS whole,
           CASE WHEN bare SIMILAR TO '[+-]?[0-9]{1,15}(\.[0-9]+)?' THEN bare::DOUBLE END AS angle,
           CASE WHEN bare LIKE '0000%' THEN NULL
                WHEN bare SIMILAR TO '[0-9]{8}'
                THEN try_cast(bare[1:4] || '-' || bare[5:6] || '-' || bare[7:8] AS DATE)
                WHEN bare SIMILAR TO '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}' THEN try_cast(bare AS DATE)
           END AS calendar_day,
           CASE WHEN bare NOT LIKE '0000%'
                 AND bare SIMILAR TO '[0-9]{8} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
                THEN try_cast(bare[1:4] || '-' || bare[5:6] || '-' || bare[7:] AS TIMESTAMP)
           END AS clock_time
    FROM texts
),
converted AS (
    SELECT *, CASE kind
        WHEN 'text' THEN text
        WHEN 'code' THEN upper(rtrim(text, ' '))
        WHEN 'mail' THEN lower(rtrim(text, ' '))
        WHEN 'bit' THEN CASE bare WHEN '1' THEN 'true' WHEN '0' THEN 'false' END
        WHEN 'tiny' THEN try_cast(whole AS UTINYINT)::VARCHAR
        WHEN 'small' THEN try_cast(whole AS SMALLINT)::VARCHAR
        WHEN 'int' THEN try_cast(whole AS INTEGER)::VARCHAR
        WHEN 'big' THEN whole::VARCHAR
        WHEN 'money' THEN CASE WHEN bare SIMILAR TO '[+-]?[0-9]{1,15}(\.[0-9]{1,4})?'
                               THEN bare::DECIMAL(19, 4)::VARCHAR END
        WHEN 'latitude' THEN CASE WHEN abs(angle) <= 90 THEN angle::VARCHAR END
        WHEN 'longitude' THEN angle::VARCHAR
        WHEN 'date' THEN calendar_day::VARCHAR
        WHEN 'time' THEN coalesce(clock_time, calendar_day::TIMESTAMP)::VARCHAR
    END AS value
    FROM readings
)
SELECT line_id, batch_id, target_table, value_no, column_name, kind, parent_table,
       omitted, text, value,
       text IS NULL AND NOT optional AS is_missing,
       CASE WHEN text IS NOT NULL AND value IS NULL THEN 'type'
            WHEN length(regexp_replace(value, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > max_length
            THEN 'length' END AS misfit,
       CASE column_name
           WHEN 'email' THEN NOT regexp_full_match(value, '.+@.{2,}\..{2,}', 's')
           WHEN 'uom' THEN value NOT IN ('EA', 'GAL', 'L', 'FT', 'M', 'LB', 'KG')
           WHEN 'job_code' THEN value NOT IN ('F', 'M')
           WHEN 'priority' THEN value NOT IN ('1', '2', '3')
           WHEN 'maintenance_level' THEN value NOT IN ('1', '2', '3', '4', '5')
       END IS TRUE AS fails_check
FROM converted
