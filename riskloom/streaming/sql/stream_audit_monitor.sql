-- uses: audit_log_ingest
SELECT date_trunc('hour', event_time) AS hour_start, agent_name, count(*) AS event_count,
       count(*) FILTER (decision = 'escalate') AS escalations,
       count(*) FILTER (llm_used) AS llm_calls, avg(latency_ms) AS avg_latency_ms
FROM audit_log_ingest
GROUP BY hour_start, agent_name
