-- uses: clean_card_rows
SELECT label, count(*) AS cnt,
       round(avg(amount) + sign(avg(amount)) * 1e-9, 2) AS avg_amount,
       round(avg(normalised_amount), 4) AS avg_norm_amount,
       round(avg(log_amount), 4) AS avg_log_amount,
       round(avg(hour_of_day) + 1e-9, 1) AS avg_hour,
       min(transaction_date) AS min_date, max(transaction_date) AS max_date
FROM clean_card_rows
GROUP BY label
