-- uses: featured_requests
SELECT request_id, feature_source, coalesce(list_sort(map_keys(features)), []) AS feature_names,
       list_transform(feature_names, lambda name: features[name]) AS feature_values
FROM featured_requests
