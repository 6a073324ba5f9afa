SELECT *, transaction_timestamp::DATE AS transaction_date
FROM (
    SELECT nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
           nullif(merchant_id, '') AS merchant_id, amount, nullif(currency, '') AS currency,
           nullif(country, '') AS country, nullif(channel, '') AS channel,
           nullif(device_id, '') AS device_id, label, nullif(scenario_type, '') AS scenario_type,
           nullif(dataset_source, '') AS dataset_source,
           CASE WHEN regexp_full_match(timestamp,
                    ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                    || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)? *')
                    AND trim(timestamp) NOT LIKE '0000%'
                THEN try_cast(trim(timestamp) AS TIMESTAMPTZ)::TIMESTAMP
           END AS transaction_timestamp
    FROM raw_transactions
)
