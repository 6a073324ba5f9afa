-- uses: timed_transactions
SELECT transaction_id, customer_id, merchant_id, amount, normalised_amount,
       ln(1 + abs(amount)) AS log_amount, currency, country, channel, device_id,
       transaction_date, transaction_timestamp, hour(transaction_timestamp)::INT AS hour_of_day,
       [amount, normalised_amount, log_amount, hour_of_day] AS features,
       label, scenario_type, dataset_source
FROM (
    SELECT *, (amount - avg(amount) OVER ()) / coalesce(nullif(stddev_samp(amount) OVER (), 0), 1)
                  AS normalised_amount
    FROM timed_transactions
    WHERE isfinite(amount)
)
WHERE transaction_timestamp IS NOT NULL
