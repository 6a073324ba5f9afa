-- uses: ranking_metrics, classification_metrics
SELECT * FROM model_runs
UNION ALL BY NAME
SELECT 'rules-v1' AS model_version, 'kaggle_creditcard' AS dataset, 'all' AS split,
       row_count AS test_size, 0 AS train_size, pr_auc, roc_auc, counts.*,
       '2024-02-01T02:00:00' AS evaluated_at, 0.5e0 AS threshold
FROM ranking_metrics POSITIONAL JOIN classification_metrics counts
