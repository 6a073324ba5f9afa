-- uses: audit_log_ingest
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY
                  list_position(['triage', 'risk_scoring', 'compliance', 'investigation'],
                                agent_name) NULLS LAST,
                  event_time, line_id) AS place
    FROM audit_log_ingest
), trails AS (
    SELECT trace_id, first(transaction_id ORDER BY place) AS transaction_id,
           list(agent_name ORDER BY place) AS agents,
           flatten(list(reasons ORDER BY place)) AS reasons,
           any_value(decision ORDER BY place DESC) AS decision,
           any_value(risk_score ORDER BY place DESC) AS risk_score,
           bool_or(llm_used) AS llm_used, min(event_time) AS started_at,
           max(event_time) AS ended_at, sum(latency_ms) AS total_latency_ms
    FROM ordered
    GROUP BY trace_id
)
SELECT *, agents = ['triage', 'risk_scoring', 'compliance']
          OR agents = ['triage', 'risk_scoring', 'compliance', 'investigation']
          OR agents = ['triage'] AND coalesce(risk_score < 0.3e0, false) AS complete
FROM trails
