-- uses: audit_log_ingest
SELECT event_time::DATE AS event_date, count(DISTINCT trace_id) AS trace_count,
       count(*) FILTER (agent_name = 'investigation') AS investigations,
       count(*) FILTER (agent_name = 'investigation' AND llm_used) AS llm_calls,
       count(prompt_hash) FILTER (agent_name = 'investigation' AND NOT llm_used) AS cache_hits,
       investigations - llm_calls - cache_hits AS gated, llm_calls * 0.03e0 AS estimated_cost,
       llm_calls > 50 AS over_call_limit, estimated_cost > 10 AS over_cost_limit
FROM audit_log_ingest
GROUP BY event_date
