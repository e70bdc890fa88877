WITH windows(window_name, opens, closes) AS (VALUES
    ('default', TIMESTAMP '2023-06-01 12:00', TIMESTAMP '2024-06-01 12:00'),
    ('all_time', '1800-01-01', '2024-06-01 12:00'),
    ('past_end', '2023-06-01 12:00', '2024-01-01'),
    ('future_end', '2024-01-01', '2025-01-01'),
    ('reversed', '2024-03-01', '2024-02-01')
),
landed AS (FROM {{measured_flights}} WHERE arrival_dt_tm <= '2024-06-01 12:00'),
repairs AS (FROM {{request_spend}})
SELECT registration_number AS plane, window_name,
       (SELECT coalesce(sum(km), 0) FROM landed
        WHERE landed.plane = registration_number AND arrival_dt_tm BETWEEN opens AND closes
       ) AS km_flown,
       (SELECT coalesce(sum(spend), 0)::DECIMAL(29, 4) FROM repairs
        WHERE repairs.plane = registration_number AND resolution_dt BETWEEN opens AND closes
       ) AS repair_costs
FROM planes, windows
