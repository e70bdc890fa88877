WITH judged AS (
    SELECT DISTINCT tickets.*, coalesce(arrival_dt_tm < '2023-06-01 12:00', false) AS expired
    FROM tickets LEFT JOIN flights ON flight_number = flight
),
accounts AS (
    SELECT *, coalesce((SELECT bool_and(expired)
                        FROM judged JOIN reservations ON reservation_id = reservation
                        WHERE customer = customer_id), false) AS expired
    FROM customer_accounts
)
SELECT 'tickets' AS table_name, ticket_number AS row_key, expired,
       if(expired, 'ERASED', f_name) AS f_name, if(expired, 'ERASED', l_name) AS l_name,
       if(expired, DATE '1900-01-01', birth_dt) AS birth_dt
FROM judged
UNION ALL BY NAME
SELECT 'customer_accounts' AS table_name, customer_id AS row_key, expired,
       if(expired, 'ERASED', f_name) AS f_name, if(expired, 'ERASED', l_name) AS l_name,
       if(expired, customer_id || '@erased.invalid', email) AS email,
       if(expired, NULL, phone_country_code) AS phone_country_code,
       if(expired, NULL, phone_subscriber_number) AS phone_subscriber_number
FROM accounts
