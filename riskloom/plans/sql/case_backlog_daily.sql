-- uses: case_transition_audit
WITH days AS (
    SELECT created_at::DATE AS status_date FROM review_cases
    UNION
    SELECT updated_at::DATE FROM case_transition_audit
), states AS (
    SELECT status_date, coalesce(
               (SELECT first(to_status ORDER BY change.updated_at DESC, update_id DESC)
                FROM case_transition_audit change
                WHERE change.case_id = saved.case_id AND change.updated_at::DATE <= status_date),
               status, 'open') AS status
    FROM days JOIN review_cases saved ON created_at::DATE <= status_date
)
SELECT status_date, status, count(*) AS case_count FROM states GROUP BY status_date, status
