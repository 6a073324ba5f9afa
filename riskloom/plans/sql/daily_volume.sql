-- uses: clean_card_rows
SELECT transaction_date, count(*) AS total_tx, count(*) FILTER (label = 1) AS fraud_tx
FROM clean_card_rows
GROUP BY transaction_date
ORDER BY transaction_date
