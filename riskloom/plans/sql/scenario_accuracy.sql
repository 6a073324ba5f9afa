-- uses: replayed_rows
SELECT scenario_type, count(*) AS total,
       count(*) FILTER (decision = 'block' AND label = 1 OR decision = 'approve' AND label = 0)
           AS correct,
       round(correct / total + 1e-12, 4) AS accuracy
FROM replayed_rows
WHERE dataset_source = 'synthetic'
GROUP BY scenario_type
ORDER BY accuracy
