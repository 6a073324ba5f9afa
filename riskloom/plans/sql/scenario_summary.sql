-- uses: transaction_gold_features
SELECT scenario_type, label, cnt, round(COLUMNS('_amount') + sign(COLUMNS('_amount')) * 1e-9, 2)
FROM (
    SELECT scenario_type, label, count(*) AS cnt, avg(amount) AS avg_amount,
           min(amount) AS min_amount, max(amount) AS max_amount
    FROM transaction_gold_features
    GROUP BY scenario_type, label
)
ORDER BY scenario_type NULLS FIRST
