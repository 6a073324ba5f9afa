-- uses: audit_trail
WITH latest AS (
    SELECT *, (SELECT max(label) FROM raw_transactions raw
               WHERE raw.transaction_id = trail.transaction_id AND label IN (0, 1)) AS label
    FROM audit_trail trail
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY ended_at DESC, trace_id DESC)
)
SELECT CASE WHEN decision IS NOT NULL THEN decision WHEN NOT complete THEN 'incomplete'
            WHEN len(agents) = 1 THEN 'early_approval' ELSE 'rules' END AS outcome,
       label, count(*) AS transaction_count, avg(risk_score) AS avg_risk_score
FROM latest
GROUP BY ALL
