-- uses: profiled_requests
SELECT request_id, 'velocity_24h' AS policy_name,
       CASE WHEN n > 10 THEN 'fail' WHEN n > 7 THEN 'warn' ELSE 'pass' END AS verdict,
       CASE verdict WHEN 'fail' THEN 'Customer has ' || n || ' transactions in 24h (limit: 10)'
                    WHEN 'warn' THEN 'Customer nearing velocity limit: ' || n || '/10 in 24h'
                    ELSE 'Velocity OK: ' || n || '/10 in 24h' END AS details,
       10e0 AS threshold, n::DOUBLE AS observed_value
FROM profiled_requests
