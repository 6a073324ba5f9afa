-- uses: clean_card_rows
SELECT count(*) AS total_transactions, count(*) FILTER (label = 1) AS fraud_count,
       total_transactions - fraud_count AS legit_count,
       round(fraud_count / nullif(total_transactions, 0) + 1e-12, 6) AS fraud_rate
FROM clean_card_rows
