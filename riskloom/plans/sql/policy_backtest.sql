-- uses: scored_gold_rows
SELECT policy_name, verdict, count(*) AS row_count, count(*) FILTER (label = 1) AS fraud_count,
       fraud_count / row_count AS fraud_rate, count(*) FILTER (triage < 0.3e0) AS early_approved
FROM (
    SELECT label, triage,
           unnest(['velocity_24h', 'geo_mismatch', 'device_mismatch', 'amount_threshold'])
               AS policy_name,
           unnest([velocity_verdict, geo_verdict, device_verdict, amount_verdict]) AS verdict
    FROM scored_gold_rows
    WHERE NOT is_card AND label IN (0, 1)
)
GROUP BY policy_name, verdict
