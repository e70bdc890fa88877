SELECT service_request_number,
       CASE WHEN resolution_dt <= '2024-06-01' THEN resolution_dt::TIMESTAMP
            ELSE TIMESTAMP '2024-06-01 12:00' END AS waited_until,
       greatest(waited_until::DATE - creation_dt, 0)::INTEGER AS days_waited
FROM service_requests
