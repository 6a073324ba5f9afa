-- uses: transaction_gold_features
SELECT customer_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
       count(*) AS tx_count, max(amount) AS max_amount
FROM (
    SELECT customer_id, amount,
           date_trunc('minute', transaction_timestamp) - to_minutes(unnest([0, 1])) AS window_start
    FROM transaction_gold_features
    WHERE customer_id <> 'unknown'
)
GROUP BY customer_id, window_start
HAVING tx_count >= 10
