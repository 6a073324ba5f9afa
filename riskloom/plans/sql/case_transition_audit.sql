-- uses: applied_case_updates
WITH moves AS (
    SELECT *, lag(status, 1, saved_status) OVER (
                  PARTITION BY case_id ORDER BY updated_at, update_id) AS from_status
    FROM applied_case_updates
    WHERE status IS NOT NULL
    QUALIFY from_status <> status
)
SELECT update_id, case_id, from_status, status AS to_status, updated_at::TIMESTAMP AS updated_at,
       from_status = 'open' AND status = 'under_review'
           OR from_status = 'under_review' AND status IN ('resolved_fraud', 'resolved_legit')
           OR from_status IN ('resolved_fraud', 'resolved_legit') AND status = 'closed' AS lawful,
       (epoch_us(updated_at) - epoch_us(lag(updated_at, 1, saved_at) OVER (
           PARTITION BY case_id ORDER BY updated_at, update_id))) / 3600e6 AS hours_in_status
FROM moves
