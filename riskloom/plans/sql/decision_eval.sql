-- uses: replayed_rows
SELECT dataset_source, count(*) FILTER (decision = 'api_error') AS error_rows,
       count(*) FILTER (decision IN ('flag', 'block', 'escalate') AND label = 1) AS tp,
       count(*) FILTER (decision IN ('flag', 'block', 'escalate') AND label = 0) AS fp,
       count(*) FILTER (decision = 'approve' AND label = 0) AS tn,
       count(*) FILTER (decision = 'approve' AND label = 1) AS fn,
       (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy,
       tp / greatest(tp + fp, 1) AS fraud_precision, tp / greatest(tp + fn, 1) AS fraud_recall
FROM replayed_rows
WHERE label IN (0, 1)
GROUP BY dataset_source
