SELECT email, money_spent, rank() OVER richest_first AS spend_rank,
       (sum(money_spent) OVER richest_first)::DECIMAL(29, 4) AS running_spend
FROM {{customer_activity}}
WINDOW richest_first AS (ORDER BY money_spent DESC)
