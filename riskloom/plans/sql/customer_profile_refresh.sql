-- uses: transaction_gold_features
WITH seen AS (
    SELECT customer_id, count(*) FILTER (transaction_timestamp > '2024-01-30') AS recent,
           list(country) FILTER (transaction_timestamp <= '2024-01-30') AS countries,
           list(device_id) FILTER (transaction_timestamp <= '2024-01-30') AS devices
    FROM transaction_gold_features
    WHERE customer_id <> 'unknown' AND transaction_timestamp <= '2024-01-31'
    GROUP BY customer_id
)
SELECT customer_id, coalesce(recent, 0) AS tx_count_24h,
       list_sort(list_distinct([c FOR c IN list_concat([], usual_countries, countries) IF c <> '']))
           AS usual_countries,
       list_sort(list_distinct([d FOR d IN list_concat([], known_devices, devices) IF d <> '']))
           AS known_devices,
       stored.customer_id IS NULL AS is_new
FROM customer_profiles stored FULL JOIN seen USING (customer_id)
