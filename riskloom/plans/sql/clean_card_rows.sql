-- uses: timed_card_rows
SELECT * EXCLUDE (class), class AS label,
       (amount - avg(amount) OVER ()) / coalesce(nullif(stddev_samp(amount) OVER (), 0), 1)
           AS normalised_amount,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       hour(transaction_timestamp)::INT AS hour_of_day
FROM timed_card_rows
WHERE transaction_timestamp IS NOT NULL AND isfinite(COLUMNS('^(amount|v[0-9]+)$'))
