-- uses: validate_requests, triage_scores, risk_scores, compliance_summary
SELECT request_id, received_at::TIMESTAMP AS received_at, transaction_id, amount, country,
       coalesce(channel, 'online') AS channel, risk_score,
       [r.policy FOR r IN results IF r.verdict <> 'pass'] AS policy_names,
       to_json({
           transaction_id: transaction_id, amount: amount, country: country,
           channel: coalesce(channel, 'online'), risk_score: risk_score,
           policy_failures: [r FOR r IN results IF r.verdict <> 'pass']
       })::VARCHAR AS evidence
FROM score_requests
JOIN validate_requests USING (request_id)
JOIN triage_scores USING (request_id)
JOIN risk_scores USING (request_id)
JOIN compliance_summary USING (request_id)
JOIN request_policy_results USING (request_id)
WHERE accepted AND NOT early_approve AND risk_score >= 0.7e0 AND any_failed
