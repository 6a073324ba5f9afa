-- uses: validate_requests, risk_scores
WITH staged AS (
    SELECT *,
           CASE WHEN amount > 5000 THEN 0.35e0 WHEN amount > 2000 THEN 0.2e0
                WHEN amount > 0 AND amount < 1 THEN 0.15e0 ELSE 0 END
               + CASE coalesce(channel, 'online') WHEN 'atm' THEN 0.05e0 WHEN 'online' THEN 0.02e0
                      ELSE 0 END
               + if(features['V14'] < -5, 0.25e0, 0) + if(features['V17'] < -5, 0.15e0, 0)
               AS triage,
           CASE WHEN triage < 0.3e0 THEN 'triage-v1'
                WHEN risk_score >= 0.7e0 AND amount >= 5000 THEN 'investigation-v1'
                ELSE 'rules-v1' END AS model_version
    FROM featured_requests
    JOIN validate_requests USING (request_id)
    JOIN risk_scores USING (request_id)
    WHERE accepted
)
SELECT request_id, transaction_id,
       CASE WHEN triage < 0.3e0 THEN 'approve'
            WHEN model_version = 'investigation-v1' THEN 'escalate'
            WHEN risk_score >= 0.8e0 THEN 'block'
            WHEN risk_score >= 0.5 OR amount >= 5000 THEN 'flag' ELSE 'approve' END AS decision,
       if(triage < 0.3e0, triage, risk_score) AS risk_score,
       if(triage < 0.3e0, 'low', risk_level) AS risk_level, model_version
FROM staged
