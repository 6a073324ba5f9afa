SELECT *
FROM feature_loads
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, load_id DESC) = 1
