-- uses: check_velocity, check_geo, check_device, check_amount
SELECT request_id, [
           {policy: v.policy_name, verdict: v.verdict, details: v.details},
           {policy: g.policy_name, verdict: g.verdict, details: g.details},
           {policy: d.policy_name, verdict: d.verdict, details: d.details},
           {policy: a.policy_name, verdict: a.verdict, details: a.details}
       ] AS results
FROM check_velocity v
JOIN check_geo g USING (request_id)
JOIN check_device d USING (request_id)
JOIN check_amount a USING (request_id)
