SELECT request.*,
       if(profile.customer_id IS NULL, 1, coalesce(tx_count_24h, 0)) AS n,
       coalesce(list_filter(usual_countries, lambda c: c IS NOT NULL), []) AS countries,
       coalesce(list_filter(known_devices, lambda d: d IS NOT NULL), []) AS devices
FROM score_requests request
LEFT JOIN customer_profiles profile USING (customer_id)
