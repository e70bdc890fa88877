SELECT lower(rtrim(email, ' ')) AS email, sum(tickets_bought)::BIGINT AS tickets_bought,
       sum(money_spent)::DECIMAL(29, 4) AS money_spent
FROM customer_accounts JOIN {{account_activity}} USING (customer_id)
GROUP BY 1
