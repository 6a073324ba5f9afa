-- uses: applied_case_updates
WITH changes AS (
    SELECT case_id,
           any_value(COLUMNS(['status', 'assigned_to', 'resolution_notes', 'updated_at'])
                     ORDER BY updated_at DESC, update_id DESC),
           count(*) AS update_count
    FROM applied_case_updates
    GROUP BY case_id
)
SELECT case_id, transaction_id, coalesce(changes.status, saved.status, 'open') AS status,
       coalesce(changes.assigned_to, saved.assigned_to) AS assigned_to,
       coalesce(changes.resolution_notes, saved.resolution_notes) AS resolution_notes,
       coalesce(changes.updated_at, saved.updated_at)::TIMESTAMP AS updated_at,
       coalesce(update_count, 0) AS update_count
FROM review_cases saved LEFT JOIN changes USING (case_id)
