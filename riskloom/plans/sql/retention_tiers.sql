-- uses: timed_transactions
SELECT as_of, data_kind, record_date,
       CASE WHEN data_kind = 'raw' THEN if(as_of - record_date > 90, 'archive', 'hot')
            WHEN data_kind = 'audit' AND record_date < as_of - INTERVAL 7 YEAR THEN 'expired'
            ELSE 'retain' END AS tier,
       count(*) AS row_count
FROM (
    SELECT unnest([DATE '2024-04-15', DATE '2031-01-15']) AS as_of, *
    FROM (
        SELECT 'raw' AS data_kind, transaction_date AS record_date FROM timed_transactions
        UNION ALL SELECT 'audit', log_date FROM audit_lines
        UNION ALL SELECT 'cases', created_at::DATE FROM review_cases
    )
)
GROUP BY ALL
