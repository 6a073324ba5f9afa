-- uses: replayed_rows
SELECT dataset_source, decision, count(*) AS cnt, 0e0 AS avg_latency_ms, 0::BIGINT AS llm_calls
FROM replayed_rows
GROUP BY dataset_source, decision
ORDER BY dataset_source NULLS FIRST, cnt DESC
