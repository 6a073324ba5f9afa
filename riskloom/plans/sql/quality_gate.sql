-- uses: null_profile
SELECT *, bool_and(passed) OVER (PARTITION BY table_name) AS table_passed
FROM (
    SELECT DISTINCT table_name, 'min_rows' AS check_name, row_count AS observed,
           row_count > if(table_name = 'card_rows', 280000, 0) AS passed
    FROM null_profile
    UNION ALL
    SELECT table_name, 'not_null:' || column_name, null_count, null_count = 0
    FROM null_profile
    WHERE column_name IN ('time', 'amount', 'class', 'transaction_id', 'customer_id',
                          'merchant_id', 'timestamp', 'label', 'scenario_type', 'dataset_source')
)
