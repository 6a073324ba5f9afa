SELECT DISTINCT feed.* REPLACE (
           CASE WHEN feed.status IN ('open', 'under_review', 'resolved_fraud', 'resolved_legit',
                                     'closed') THEN feed.status END AS status),
       coalesce(saved.status, 'open') AS saved_status, saved.updated_at AS saved_at
FROM case_updates feed JOIN review_cases saved USING (case_id)
WHERE feed.updated_at >= saved.updated_at
