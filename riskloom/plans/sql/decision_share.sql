-- uses: replayed_rows
SELECT decision, count(*) AS cnt, round(count(*) / sum(count(*)) OVER () + 1e-12, 4) AS pct
FROM replayed_rows
GROUP BY decision
ORDER BY cnt DESC
