-- uses: transaction_history
SELECT transaction_id, customer_id, transaction_timestamp, tx_count_24h, velocity_verdict
FROM transaction_history
