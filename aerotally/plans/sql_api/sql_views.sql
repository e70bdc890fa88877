SELECT *
FROM (SELECT count(*) AS planes, coalesce(sum(km_flown), 0) AS fleet_km,
             coalesce(sum(number_open_srs), 0)::BIGINT AS open_requests
      FROM (SELECT DISTINCT ON (registration_number) * FROM {{fleet_status}})),
     (SELECT count(*) AS completed_flights, coalesce(sum(tickets_sold), 0)::BIGINT AS tickets_sold,
             coalesce(sum(revenue), 0)::DECIMAL(29, 4) AS revenue
      FROM {{flight_revenue}}),
     (SELECT count(*) AS emails, coalesce(sum(tickets_bought), 0)::BIGINT AS tickets_bought,
             coalesce(sum(money_spent), 0)::DECIMAL(29, 4) AS money_spent
      FROM {{customer_activity}})
