-- uses: checked_audit_lines
SELECT j ->> 'event_id' AS event_id, line_id, log_date, j ->> 'trace_id' AS trace_id,
       j ->> 'transaction_id' AS transaction_id,
       coalesce(j ->> 'dataset_source', 'live') AS dataset_source,
       j ->> 'agent_name' AS agent_name, j ->> 'action' AS action, j ->> 'decision' AS decision,
       (j ->> 'risk_score')::DOUBLE AS risk_score, j ->> '$.reasons[*]' AS reasons,
       j ->> 'scenario_type' AS scenario_type,
       coalesce(j ->> 'model_version', 'rules-v1') AS model_version,
       j ->> 'policy_result' AS policy_result,
       coalesce((j ->> 'llm_used')::BOOLEAN, false) AS llm_used,
       j ->> 'prompt_hash' AS prompt_hash,
       coalesce((j ->> 'latency_ms')::DOUBLE, 0) AS latency_ms, event_time
FROM checked_audit_lines
WHERE violations = []
QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
