-- uses: clean_card_rows
SELECT hour_of_day, count(*) AS total_tx, count(*) FILTER (label = 1) AS fraud_tx,
       round(fraud_tx / total_tx + 1e-12, 6) AS fraud_rate
FROM clean_card_rows
GROUP BY hour_of_day
ORDER BY hour_of_day
