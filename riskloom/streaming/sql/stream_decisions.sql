-- uses: validate_requests, triage_scores, risk_scores, compliance_summary
WITH staged AS (
    SELECT *, CASE WHEN early_approve THEN 1 WHEN risk_score >= 0.7e0 AND any_failed THEN 4
                   ELSE 3 END AS stages
    FROM score_requests
    JOIN validate_requests USING (request_id)
    JOIN triage_scores USING (request_id)
    JOIN risk_scores USING (request_id)
    JOIN compliance_summary USING (request_id)
    WHERE accepted
)
SELECT request_id, transaction_id,
       CASE WHEN stages = 1 THEN 'approve' WHEN stages = 4 THEN 'escalate'
            WHEN risk_score >= 0.8e0 THEN 'block' WHEN risk_score >= 0.5 OR any_failed THEN 'flag'
            ELSE 'approve' END AS decision,
       if(early_approve, triage_score, risk_score) AS risk_score,
       if(early_approve, 'low', risk_level) AS risk_level,
       CASE stages WHEN 1 THEN 'triage-v1' WHEN 3 THEN 'rules-v1' ELSE 'investigation-v1' END
           AS model_version,
       stages::BIGINT AS audit_event_count
FROM staged
