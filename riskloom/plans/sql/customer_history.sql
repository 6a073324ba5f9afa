-- uses: transaction_history
SELECT transaction_id, customer_id, transaction_timestamp, usual_countries, known_device_count,
       geo_verdict, device_verdict
FROM transaction_history
