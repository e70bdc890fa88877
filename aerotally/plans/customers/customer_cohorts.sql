WITH flown AS (
    SELECT customer, price, date_trunc('month', arrival_dt_tm)::DATE AS flown_in,
           min(flown_in) OVER (PARTITION BY customer) AS cohort_month
    FROM (SELECT DISTINCT * FROM tickets)
    JOIN reservations ON reservation_id = reservation
    JOIN flights ON flight_number = flight
    WHERE arrival_dt_tm < '2024-06-01 12:00'
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer) AS cohort_size FROM flown GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, flown_in)::INTEGER AS months_since,
       count(DISTINCT customer) AS active_customers, cohort_size,
       sum(price)::DECIMAL(29, 4) AS revenue
FROM flown JOIN cohorts USING (cohort_month)
GROUP BY ALL
