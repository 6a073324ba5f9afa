-- uses: identified_transactions
SELECT *, count(*) OVER recent AS probe_count,
       count(DISTINCT merchant_id) OVER recent AS merchant_count
FROM identified_transactions
WHERE amount > 0 AND amount <= 2
WINDOW recent AS (PARTITION BY customer_id ORDER BY epoch_us(t) RANGE 299999999 PRECEDING)
QUALIFY probe_count >= 5 AND merchant_count >= 3
