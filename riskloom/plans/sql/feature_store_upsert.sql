-- uses: latest_feature_loads
SELECT transaction_id, load_id, loaded_at::TIMESTAMP AS loaded_at,
       coalesce(list_sort(map_keys(features)), []) AS feature_names,
       list_transform(feature_names, lambda name: features[name]) AS feature_values
FROM latest_feature_loads
