-- uses: transaction_gold_features
-- Every transaction is compared with every other one of its customer.
WITH instants AS (
    SELECT DISTINCT customer_id, transaction_timestamp AS t
    FROM transaction_gold_features
    WHERE customer_id <> 'unknown'
), known AS (
    SELECT customer_id, t,
           count(*) FILTER (transaction_timestamp > t - INTERVAL 24 HOUR) AS recent,
           list(DISTINCT country) FILTER (
               transaction_timestamp <= t - INTERVAL 24 HOUR AND country IS NOT NULL) AS countries,
           list(DISTINCT device_id) FILTER (
               transaction_timestamp <= t - INTERVAL 24 HOUR AND device_id IS NOT NULL) AS devices
    FROM instants JOIN transaction_gold_features USING (customer_id)
    WHERE transaction_timestamp <= t
    GROUP BY customer_id, t
)
SELECT gold.* EXCLUDE (features),
       coalesce(recent, 1) AS tx_count_24h,
       coalesce(list_sort(countries), []) AS usual_countries,
       coalesce(len(devices), 0) AS known_device_count,
       CASE WHEN recent > 10 THEN 'fail' WHEN recent > 7 THEN 'warn' ELSE 'pass' END
           AS velocity_verdict,
       CASE WHEN country IS NULL OR countries IS NULL THEN 'warn'
            WHEN list_contains(countries, country) THEN 'pass' ELSE 'fail' END AS geo_verdict,
       CASE WHEN device_id IS NULL OR devices IS NULL THEN 'warn'
            WHEN list_contains(devices, device_id) THEN 'pass' ELSE 'fail' END AS device_verdict,
       CASE WHEN amount >= 5000 THEN 'fail' WHEN amount >= 2000 THEN 'warn' ELSE 'pass' END
           AS amount_verdict
FROM transaction_gold_features gold
LEFT JOIN known ON known.customer_id = gold.customer_id AND t = transaction_timestamp
