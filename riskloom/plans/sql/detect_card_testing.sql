-- uses: card_testing_rows
SELECT transaction_id, customer_id, transaction_timestamp, probe_count, merchant_count
FROM card_testing_rows
