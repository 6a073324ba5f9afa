-- uses: clean_card_rows
SELECT label, cnt, round(COLUMNS('_amount') + sign(COLUMNS('_amount')) * 1e-9, 2)
FROM (
    SELECT label, count(*) AS cnt, min(amount) AS min_amount, avg(amount) AS avg_amount,
           max(amount) AS max_amount, stddev_samp(amount) AS std_amount,
           median(amount) AS median_amount
    FROM clean_card_rows
    GROUP BY label
)
