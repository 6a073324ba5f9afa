-- uses: scored_gold_rows
SELECT *,
       CASE WHEN triage < 0.3e0 THEN 'triage-v1'
            WHEN risk >= 0.7e0 AND failed <> [] THEN 'investigation-v1'
            ELSE 'rules-v1' END AS model_version,
       CASE WHEN triage < 0.3e0 THEN 'approve' WHEN risk >= 0.7e0 AND failed <> [] THEN 'escalate'
            WHEN risk >= 0.8e0 THEN 'block' WHEN risk >= 0.5e0 OR failed <> [] THEN 'flag'
            ELSE 'approve' END AS decision
FROM (
    SELECT *, list_where(
                  ['velocity_24h', 'geo_mismatch', 'device_mismatch', 'amount_threshold'],
                  [velocity_verdict = 'fail', geo_verdict = 'fail', device_verdict = 'fail',
                   amount_verdict = 'fail']) AS failed
    FROM scored_gold_rows
    WHERE NOT is_card
)
