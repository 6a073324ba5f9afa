-- uses: transaction_gold_features
SELECT customer_id, max(transaction_timestamp) AS last_seen,
       count(*) FILTER (recent) AS tx_count_24h,
       list_sort(list_distinct(list(if(recent, NULL, country)))) AS usual_countries,
       list_sort(list_distinct(list(if(recent, NULL, device_id)))) AS known_devices
FROM (
    SELECT *, transaction_timestamp + INTERVAL 24 HOUR
                  > max(transaction_timestamp) OVER (PARTITION BY customer_id) AS recent
    FROM transaction_gold_features
    WHERE customer_id <> 'unknown'
)
GROUP BY customer_id
