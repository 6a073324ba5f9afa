-- uses: card_gold_features, transaction_gold_features
WITH offers AS (
    SELECT transaction_id, 'cards' AS gold_table, transaction_timestamp, features,
           ['V' || n FOR n IN range(1, 29)] || ['normalised_amount', 'hour_of_day'] AS names
    FROM card_gold_features
    UNION ALL
    SELECT transaction_id, 'transactions', transaction_timestamp, features,
           ['amount', 'normalised_amount', 'log_amount', 'hour_of_day']
    FROM transaction_gold_features
), store AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY gold_table, transaction_timestamp DESC, features DESC
    ) = 1
)
SELECT transaction_id, gold_table, coalesce(list_sort(names), []) AS feature_names,
       [features[list_position(names, name)] FOR name IN coalesce(list_sort(names), [])]
           AS feature_values
FROM (SELECT transaction_id FROM offers UNION SELECT transaction_id FROM score_requests)
LEFT JOIN store USING (transaction_id)
WHERE transaction_id IS NOT NULL
