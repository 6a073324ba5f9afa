SELECT load_id, transaction_id,
       least(1, CASE WHEN amount > 5000 THEN 0.3e0 WHEN amount > 2000 THEN 0.15e0
                     WHEN amount > 0 AND amount < 1 THEN 0.2e0 ELSE 0 END
           + if(z > 3, 0.2e0, 0) + if(f['V14'] < -5, 0.25e0, 0) + if(f['V17'] < -5, 0.15e0, 0)
           + if(f['V12'] < -5, 0.1e0, 0) + if(f['V10'] < -5, 0.1e0, 0)
           + if(f['V3'] < -5, 0.05e0, 0)) AS risk_score
FROM (
    SELECT load_id, transaction_id, features AS f,
           coalesce(features['amount'], features['Amount']) AS given,
           if(isnan(given), NULL, given) AS amount,
           if(isnan(features['normalised_amount']), NULL, features['normalised_amount']) AS z
    FROM feature_loads
)
