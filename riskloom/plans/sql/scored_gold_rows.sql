-- uses: card_gold_features, transaction_history, latest_feature_loads
SELECT *,
       CASE WHEN amount > 5000 THEN 0.35e0 WHEN amount > 2000 THEN 0.2e0
            WHEN amount > 0 AND amount < 1 THEN 0.15e0 WHEN amount < 0 THEN 0.1e0 ELSE 0 END
           + if(hour_of_day < 6, 0.15e0, 0)
           + CASE coalesce(channel, 'online') WHEN 'atm' THEN 0.05e0 WHEN 'online' THEN 0.02e0
                  ELSE 0 END
           + if(v14 < -5, 0.25e0, 0) + if(v17 < -5, 0.15e0, 0) AS triage,
       least(1, CASE WHEN amount > 5000 THEN 0.3e0 WHEN amount > 2000 THEN 0.15e0
                     WHEN amount > 0 AND amount < 1 THEN 0.2e0 ELSE 0 END
           + if(normalised_amount > 3, 0.2e0, 0) + if(v14 < -5, 0.25e0, 0)
           + if(v17 < -5, 0.15e0, 0) + if(v12 < -5, 0.1e0, 0) + if(v10 < -5, 0.1e0, 0)
           + if(v3 < -5, 0.05e0, 0)) AS risk,
       CASE WHEN triage < 0.3e0 OR risk < 0.3e0 THEN 'low' WHEN risk < 0.6e0 THEN 'medium'
            WHEN risk < 0.8e0 THEN 'high' ELSE 'critical' END AS level
FROM (
    SELECT true AS is_card, * EXCLUDE (features) FROM card_gold_features
    UNION ALL BY NAME
    SELECT false AS is_card, history.*, features['V14'] AS v14, features['V17'] AS v17,
           features['V12'] AS v12, features['V10'] AS v10, features['V3'] AS v3
    FROM transaction_history history LEFT JOIN latest_feature_loads USING (transaction_id)
)
