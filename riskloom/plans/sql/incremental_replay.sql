-- uses: replayed_rows
SELECT transaction_date, decision, count(*) AS row_count,
       count(*) FILTER (label = 1) AS fraud_count, avg(risk_score) AS avg_risk_score
FROM replayed_rows
WHERE NOT is_card
GROUP BY transaction_date, decision
