WITH split AS (
    SELECT line_id, source_file,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
               list_transform(
                   regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                   lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''))
           END AS f
    FROM delivery_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
)
SELECT line_id, source_file, f[1] AS transaction_id, f[2] AS customer_id, f[3] AS merchant_id,
       CASE WHEN regexp_full_match(f[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(f[4] AS DOUBLE) END AS amount,
       f[5] AS currency, f[6] AS country, f[7] AS channel, f[8] AS device_id, f[9] AS timestamp,
       CASE WHEN regexp_full_match(f[10], ' *[+-]?\d+ *') THEN try_cast(f[10] AS INT) END AS label,
       f[11] AS scenario_type, f[12] AS dataset_source,
       f IS NULL OR len(f) <> 12 OR (f[4] IS NOT NULL AND amount IS NULL)
           OR (f[10] IS NOT NULL AND label IS NULL) AS malformed
FROM split
