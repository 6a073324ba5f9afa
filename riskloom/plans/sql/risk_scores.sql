-- uses: featured_requests
WITH inputs AS (
    SELECT request_id, amount, features AS f,
           if(isnan(features['normalised_amount']), NULL, features['normalised_amount']) AS z,
           try_cast(amount::VARCHAR AS DECIMAL(38, 2)) AS shown
    FROM featured_requests
    WHERE isfinite(amount)
)
SELECT request_id,
       least(1, CASE WHEN amount > 5000 THEN 0.3e0 WHEN amount > 2000 THEN 0.15e0
                     WHEN amount > 0 AND amount < 1 THEN 0.2e0 ELSE 0 END
           + if(z > 3, 0.2e0, 0) + if(f['V14'] < -5, 0.25e0, 0) + if(f['V17'] < -5, 0.15e0, 0)
           + if(f['V12'] < -5, 0.1e0, 0) + if(f['V10'] < -5, 0.1e0, 0)
           + if(f['V3'] < -5, 0.05e0, 0)) AS risk_score,
       CASE WHEN risk_score >= 0.8e0 THEN 'critical' WHEN risk_score >= 0.6e0 THEN 'high'
            WHEN risk_score >= 0.3e0 THEN 'medium' ELSE 'low' END AS risk_level,
       printf('Risk score %.2f (%s): ', risk_score, risk_level) || coalesce(nullif(concat_ws('; ',
           CASE WHEN amount > 5000 THEN 'amount=$' || shown || ' >$5K'
                WHEN amount > 2000 THEN 'amount=$' || shown || ' >$2K'
                WHEN amount > 0 AND amount < 1 THEN 'micro-charge $' || shown END,
           CASE WHEN z > 3 THEN 'normalised_amount=' || z::VARCHAR::DECIMAL(38, 2) || ' (>3σ)' END,
           nullif(array_to_string(list_transform(
               list_filter(['V14', 'V17', 'V12', 'V10', 'V3'], lambda v: f[v] < -5),
               lambda v: v || '=' || f[v]::VARCHAR::DECIMAL(38, 2)), '; '), '')
       ), ''), 'no significant signals') AS explanation
FROM inputs
