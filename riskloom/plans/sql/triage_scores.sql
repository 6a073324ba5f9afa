-- uses: featured_requests
WITH inputs AS (
    SELECT request_id, amount, hour(coalesce(timestamp, received_at)) AS h,
           coalesce(channel, 'online') AS channel, features['V14'] AS v14, features['V17'] AS v17,
           try_cast(amount::VARCHAR AS DECIMAL(38, 2)) AS shown
    FROM featured_requests
    WHERE isfinite(amount)
)
SELECT request_id,
       CASE WHEN amount > 5000 THEN 0.35e0 WHEN amount > 2000 THEN 0.2e0
            WHEN amount > 0 AND amount < 1 THEN 0.15e0 WHEN amount < 0 THEN 0.1e0 ELSE 0 END
           + if(h < 6, 0.15e0, 0)
           + CASE channel WHEN 'atm' THEN 0.05e0 WHEN 'online' THEN 0.02e0 ELSE 0 END
           + if(v14 < -5, 0.25e0, 0) + if(v17 < -5, 0.15e0, 0) AS triage_score,
       triage_score < 0.3e0 AS early_approve,
       if(early_approve, 'Low-risk triage: ', '') || coalesce(nullif(concat_ws('; ',
           CASE WHEN amount > 5000 THEN 'Very high amount: $' || shown
                WHEN amount > 2000 THEN 'High amount: $' || shown
                WHEN amount > 0 AND amount < 1
                    THEN 'Micro-charge: $' || shown || ' (card testing signal)'
                WHEN amount < 0 THEN 'Refund transaction' END,
           CASE WHEN h < 6 THEN 'Late-night transaction (hour=' || h || ')' END,
           CASE WHEN v14 < -5
                THEN 'V14=' || v14::VARCHAR::DECIMAL(38, 2) || ' (strong fraud signal)' END,
           CASE WHEN v17 < -5 THEN 'V17=' || v17::VARCHAR::DECIMAL(38, 2) || ' (fraud signal)' END
       ), ''), 'no risk signals') AS reason
FROM inputs
