SELECT request_id, 'amount_threshold' AS policy_name,
       CASE WHEN amount >= 5000 THEN 'fail' WHEN amount >= 2000 THEN 'warn' ELSE 'pass' END
           AS verdict,
       'Amount $' || if(signbit(amount), '-', '') || abs(amount)::VARCHAR::DECIMAL(38, 2)
           || CASE verdict WHEN 'fail' THEN ' exceeds critical threshold $5000.00'
                           WHEN 'warn' THEN ' exceeds high threshold $2000.00'
                           ELSE ' within normal range' END AS details,
       2000e0 AS threshold, amount AS observed_value
FROM score_requests
WHERE isfinite(amount)
