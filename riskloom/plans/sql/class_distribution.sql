-- uses: clean_card_rows, transaction_gold_features
SELECT gold_table, label, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY gold_table)::BIGINT AS total_rows
FROM (
    SELECT 'cards' AS gold_table, label FROM clean_card_rows
    UNION ALL
    SELECT 'transactions', label FROM transaction_gold_features
)
GROUP BY gold_table, label
