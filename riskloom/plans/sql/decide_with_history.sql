-- uses: decisions_with_history
SELECT transaction_id, customer_id, transaction_timestamp, decision,
       if(triage < 0.3e0, triage, risk) AS risk_score, level AS risk_level, model_version,
       if(triage < 0.3e0, [], failed) AS failed_policies
FROM decisions_with_history
