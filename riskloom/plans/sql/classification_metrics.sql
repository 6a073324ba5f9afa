-- uses: scored_gold_rows
SELECT tp, fp, tn, fn,
       tp / greatest(tp + fp, 1) AS fraud_precision, tp / greatest(tp + fn, 1) AS fraud_recall,
       ((tp + fn) * fraud_precision + (tn + fp) * tn / greatest(tn + fn, 1)) / n
           AS precision_weighted,
       (tp + tn) / n AS recall_weighted,
       ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
           + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / n AS f1_weighted
FROM (
    SELECT count(*) FILTER (risk >= 0.5 AND label = 1) AS tp,
           count(*) FILTER (risk >= 0.5 AND label <> 1) AS fp,
           count(*) FILTER (risk < 0.5 AND label <> 1) AS tn,
           count(*) FILTER (risk < 0.5 AND label = 1) AS fn, greatest(count(*), 1) AS n
    FROM scored_gold_rows
    WHERE is_card
)
