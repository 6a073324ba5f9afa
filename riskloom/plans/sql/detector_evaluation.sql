-- uses: card_testing_rows, account_takeover_rows, velocity_hits, detect_refund_abuse
WITH flags AS (
    SELECT 'card_testing' AS detector, scenario_type AS truth FROM card_testing_rows
    UNION ALL SELECT 'account_takeover', scenario_type FROM account_takeover_rows
    UNION ALL SELECT 'velocity_attack', scenario_type FROM velocity_hits
    UNION ALL SELECT 'merchant_fraud', scenario_type
              FROM transaction_gold_features JOIN detect_refund_abuse USING (merchant_id)
), counts AS (
    SELECT name AS scenario_type,
           (SELECT count(truth) FROM flags WHERE detector = name) AS flagged_rows,
           (SELECT count(*) FROM transaction_gold_features gold WHERE gold.scenario_type = name)
               AS scenario_rows,
           (SELECT count(*) FROM flags WHERE detector = name AND truth = name) AS true_hits
    FROM unnest(['card_testing', 'account_takeover', 'velocity_attack', 'merchant_fraud']) d(name)
)
SELECT *, true_hits / greatest(flagged_rows, 1) AS detector_precision,
       true_hits / greatest(scenario_rows, 1) AS detector_recall
FROM counts
