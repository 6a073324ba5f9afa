-- uses: clean_card_rows, transaction_gold_features
SELECT *, total_rows - distinct_ids AS collisions
FROM (
    SELECT 'cards' AS gold_table, count(*) AS total_rows,
           count(DISTINCT [time, amount, v1, v2]::VARCHAR) AS distinct_ids
    FROM clean_card_rows
    UNION ALL
    SELECT 'transactions', count(*), count(DISTINCT transaction_id) FROM transaction_gold_features
)
