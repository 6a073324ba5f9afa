-- uses: timed_transactions
SELECT unnest(['csv', 'parquet']) AS file_format, transaction_id, customer_id, merchant_id, amount,
       currency, country, channel, device_id, transaction_timestamp AS timestamp, label,
       scenario_type, dataset_source
FROM timed_transactions
WHERE transaction_timestamp IS NOT NULL
