-- uses: identified_transactions
SELECT *, count(*) OVER recent AS suspect_count, sum(amount) OVER recent AS suspect_amount
FROM identified_transactions
WHERE amount >= 500 AND geo_verdict = 'fail' AND device_verdict = 'fail'
WINDOW recent AS (PARTITION BY customer_id ORDER BY epoch_us(t) RANGE 3599999999 PRECEDING)
QUALIFY suspect_count >= 2
