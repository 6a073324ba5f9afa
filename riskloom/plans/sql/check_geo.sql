-- uses: profiled_requests
SELECT request_id, 'geo_mismatch' AS policy_name,
       CASE WHEN countries = [] THEN 'warn' WHEN list_contains(countries, country) THEN 'pass'
            ELSE 'fail' END AS verdict,
       CASE verdict WHEN 'warn' THEN 'No country history available — cannot evaluate geo risk'
                    WHEN 'pass' THEN 'Country ' || country || ' matches usual pattern'
                    ELSE 'Country ' || country || ' not in usual countries ['''
                         || array_to_string(countries, ''', ''') || ''']' END AS details
FROM profiled_requests
WHERE country IS NOT NULL
