SELECT model_version, dataset, pr_auc, roc_auc, fraud_precision, fraud_recall, f1_weighted,
       tp, fp, tn, fn, evaluated_at,
       (SELECT 1 + count(*) FROM model_runs later WHERE later.evaluated_at > run.evaluated_at)::INT
           AS recency_rank
FROM model_runs run
ORDER BY evaluated_at DESC
