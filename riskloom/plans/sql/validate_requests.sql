SELECT request_id, violations, violations = [] AS accepted
FROM (
    SELECT request_id, list_filter([
        if(transaction_id IS NULL, 'transaction_id', NULL),
        if(customer_id IS NULL, 'customer_id', NULL),
        if(merchant_id IS NULL, 'merchant_id', NULL),
        if(amount IS NULL OR NOT isfinite(amount) OR amount < 0, 'amount', NULL),
        if(length(currency) > 3, 'currency', NULL),
        if(country IS NULL OR length(country) > 3, 'country', NULL),
        if(dataset_source NOT IN ('kaggle', 'synthetic', 'live'), 'dataset_source', NULL),
        if(scenario_type NOT IN ('card_testing', 'account_takeover', 'merchant_fraud',
                                 'velocity_attack', 'legitimate'), 'scenario_type', NULL),
        if(label NOT IN (0, 1), 'label', NULL),
        if(list_count(map_values(features)) < cardinality(features), 'features', NULL)
    ], lambda name: name IS NOT NULL) AS violations
    FROM score_requests
)
