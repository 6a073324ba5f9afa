SELECT case_id, violations, violations = [] AS accepted
FROM (
    SELECT case_id, list_filter([
        if(trace_id IS NULL, 'trace_id', NULL),
        if(transaction_id IS NULL, 'transaction_id', NULL),
        if(decision IN ('approve', 'flag', 'block', 'escalate'), NULL, 'decision'),
        if(risk_score BETWEEN 0 AND 1 AND NOT isnan(risk_score), NULL, 'risk_score'),
        if(risk_level IN ('low', 'medium', 'high', 'critical'), NULL, 'risk_level'),
        if(len(policy_results) > len([
               r FOR r IN policy_results
               IF r.policy_name IS NOT NULL AND r.verdict IN ('pass', 'warn', 'fail')]),
           'policy_results', NULL),
        if(status NOT IN ('open', 'under_review', 'resolved_fraud', 'resolved_legit', 'closed'),
           'status', NULL)
    ], lambda name: name IS NOT NULL) AS violations
    FROM review_cases
)
