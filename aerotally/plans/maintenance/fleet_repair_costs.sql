SELECT coalesce(sum(repair_costs), 0)::DECIMAL(29, 4) AS repair_costs FROM {{repair_costs}}
