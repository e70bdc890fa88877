SELECT target_table, coalesce(max(row_key::BIGINT), 0) AS last_key
FROM (SELECT unnest(['customer_accounts', 'part_vendors', 'employees', 'flights', 'reservations',
                     'service_requests', 'tickets', 'part_orders', 'licenses', 'maintenance_tasks'])
             AS target_table)
LEFT JOIN {{stored_keys}} USING (target_table)
GROUP BY target_table
