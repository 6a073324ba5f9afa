-- uses: transaction_history
SELECT *, transaction_timestamp AS t FROM transaction_history WHERE customer_id <> 'unknown'
