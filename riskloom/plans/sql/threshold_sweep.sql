-- uses: scored_gold_rows
SELECT threshold_pct::INT AS threshold_pct,
       count(*) FILTER (risk >= threshold_pct / 100) AS flagged_rows,
       count(*) FILTER (risk >= threshold_pct / 100 AND label = 1) AS flagged_frauds,
       flagged_rows / count(*) AS flag_rate,
       flagged_frauds / greatest(flagged_rows, 1) AS fraud_precision,
       flagged_frauds / greatest(count(*) FILTER (label = 1), 1) AS fraud_recall
FROM (
    SELECT unnest(range(0, 101, 5)) AS threshold_pct, risk, label
    FROM scored_gold_rows
    WHERE is_card
)
GROUP BY threshold_pct
