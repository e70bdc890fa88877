SELECT plane, date_trunc('month', resolution_dt)::DATE AS resolution_month,
       sum(order_count)::BIGINT AS order_count, sum(spend)::DECIMAL(29, 4) AS repair_costs
FROM {{request_spend}}
WHERE resolution_dt IS NOT NULL
GROUP BY ALL
