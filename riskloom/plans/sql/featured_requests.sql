-- uses: latest_feature_loads
SELECT request.* REPLACE (
           if(cardinality(request.features) > 0, request.features, stored.features) AS features),
       CASE WHEN cardinality(request.features) > 0 THEN 'inline'
            WHEN cardinality(stored.features) > 0 THEN 'store'
            ELSE 'none' END AS feature_source
FROM score_requests request
LEFT JOIN latest_feature_loads stored USING (transaction_id)
