-- uses: delivery_csv_parse, timed_transactions
WITH incoming AS (
    SELECT * EXCLUDE (source_file, malformed, timestamp),
           try_cast(trim(timestamp) AS TIMESTAMPTZ)::TIMESTAMP AS transaction_timestamp,
           transaction_timestamp::DATE AS transaction_date
    FROM delivery_csv_parse
    WHERE NOT malformed AND transaction_id IS NOT NULL AND year(transaction_timestamp) > 0
      AND regexp_full_match(timestamp,
              ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
              || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)? *')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id)
)
SELECT * FROM timed_transactions ANTI JOIN incoming USING (transaction_id)
UNION ALL BY NAME
SELECT * FROM incoming
