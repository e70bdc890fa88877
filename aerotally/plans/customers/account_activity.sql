SELECT customer_id, count(ticket_number) AS tickets_bought,
       coalesce(sum(price), 0)::DECIMAL(29, 4) AS money_spent
FROM {{customer_tickets}}
GROUP BY customer_id
