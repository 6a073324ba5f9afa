-- uses: scored_gold_rows
SELECT transaction_id, dataset_source, if(is_card, 'unknown', scenario_type) AS scenario_type,
       label,
       CASE WHEN refused THEN 'api_error' WHEN triage < 0.3e0 THEN 'approve'
            WHEN risk >= 0.7e0 AND amount >= 5000 THEN 'escalate' WHEN risk >= 0.8e0 THEN 'block'
            WHEN risk >= 0.5e0 OR amount >= 5000 THEN 'flag' ELSE 'approve' END AS decision,
       CASE WHEN refused THEN 0 WHEN triage < 0.3e0 THEN triage ELSE risk END AS risk_score,
       if(refused, 'unknown', level) AS risk_level, false AS llm_used, is_card, transaction_date
FROM (
    SELECT *, amount < 0 OR (NOT is_card AND (
                  length(country) > 3 OR label NOT IN (0, 1)
                  OR dataset_source NOT IN ('kaggle', 'synthetic', 'live')
                  OR scenario_type NOT IN ('card_testing', 'account_takeover', 'merchant_fraud',
                                           'velocity_attack', 'legitimate'))) AS refused
    FROM scored_gold_rows
)
