WITH objects AS (
    SELECT line_id, log_date,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END
           END AS j
    FROM audit_lines
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(j ->> 'timestamp',
                       ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                       || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)? *')
                   THEN try_cast(trim(j ->> 'timestamp') AS TIMESTAMPTZ)::TIMESTAMP
              END AS event_time
    FROM objects
)
SELECT *, if(j IS NULL, ['json'], list_filter(list_concat(
           [name FOR name IN ['event_id', 'trace_id', 'transaction_id', 'agent_name', 'action']
                 IF json_type(j, name) IS DISTINCT FROM 'VARCHAR'],
           [name FOR name IN ['model_version', 'prompt_hash']
                 IF json_type(j, name) NOT IN ('VARCHAR', 'NULL')],
           [name FOR name IN ['risk_score', 'latency_ms']
                 IF json_type(j, name) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                    OR try_cast(j ->> name AS DOUBLE) < 0
                    OR name = 'risk_score' AND try_cast(j ->> name AS DOUBLE) > 1],
           [if(event_time IS NULL, 'timestamp', NULL),
            if(json_type(j, 'llm_used') NOT IN ('BOOLEAN', 'NULL'), 'llm_used', NULL),
            if(json_type(j, 'reasons') NOT IN ('ARRAY', 'NULL')
               OR [t FOR t IN json_type(j, '$.reasons[*]') IF t <> 'VARCHAR'] <> [],
               'reasons', NULL),
            if((j ->> 'decision') NOT IN ('approve', 'flag', 'block', 'escalate'),
               'decision', NULL),
            if((j ->> 'policy_result') NOT IN ('pass', 'warn', 'fail'), 'policy_result', NULL),
            if((j ->> 'dataset_source') NOT IN ('kaggle', 'synthetic', 'live'),
               'dataset_source', NULL),
            if((j ->> 'scenario_type') NOT IN ('card_testing', 'account_takeover', 'merchant_fraud',
                                               'velocity_attack', 'legitimate'),
               'scenario_type', NULL)]
       ), lambda name: name IS NOT NULL)) AS violations
FROM timed
