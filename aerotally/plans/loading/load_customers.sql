SELECT new_id AS customer_id, line_id, v['f_name'] AS f_name, v['l_name'] AS l_name,
       v['email'] AS email, v['phone_country_code']::SMALLINT AS phone_country_code,
       v['phone_subscriber_number']::BIGINT AS phone_subscriber_number
FROM {{lines_accepted_alone}}
WHERE target_table = 'customer_accounts'
