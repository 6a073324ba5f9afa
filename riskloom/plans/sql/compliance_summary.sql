-- uses: request_policy_results
SELECT request_id, [r.verdict FOR r IN results] AS policy_verdicts, failed <> [] AS any_failed,
       coalesce(nullif(concat_ws('; ',
           nullif(len(failed), 0) || ' policy FAIL: ' || array_to_string(failed, ', '),
           nullif(len(warned), 0) || ' policy WARN: ' || array_to_string(warned, ', ')
       ), ''), 'All policies passed') AS summary
FROM (
    SELECT *, [r.policy FOR r IN results IF r.verdict = 'fail'] AS failed,
           [r.policy FOR r IN results IF r.verdict = 'warn'] AS warned
    FROM request_policy_results
)
