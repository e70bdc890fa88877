SELECT * REPLACE (lower(rtrim(email, ' ')) AS email) FROM customer_accounts
