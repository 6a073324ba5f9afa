-- uses: request_policy_results
SELECT *
FROM (
    FROM check_velocity
    UNION ALL BY NAME FROM check_geo
    UNION ALL BY NAME FROM check_device
    UNION ALL BY NAME FROM check_amount
)
SEMI JOIN request_policy_results USING (request_id)
