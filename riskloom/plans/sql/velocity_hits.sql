-- uses: identified_transactions
SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(t) RANGE 119999999 PRECEDING)
              AS recent
FROM identified_transactions
QUALIFY recent >= 10
