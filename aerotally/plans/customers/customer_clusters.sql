WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT customer_id, 'mail ' || lower(rtrim(email, ' ')) AS contact FROM customer_accounts
    UNION ALL
    SELECT customer_id, 'phone ' || phone_country_code || ' ' || phone_subscriber_number
    FROM customer_accounts
),
labels(customer_id, cluster_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM customer_accounts
    UNION ALL
    SELECT customer_id, min(offered)
    FROM (SELECT contact, min(cluster_id) AS offered
          FROM labels JOIN contacts USING (customer_id) GROUP BY contact)
    JOIN contacts USING (contact)
    JOIN recurring.labels USING (customer_id)
    WHERE offered < cluster_id
    GROUP BY customer_id
)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
