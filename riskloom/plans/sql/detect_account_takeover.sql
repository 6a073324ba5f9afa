-- uses: account_takeover_rows
SELECT transaction_id, customer_id, transaction_timestamp, country, device_id, suspect_count,
       suspect_amount
FROM account_takeover_rows
