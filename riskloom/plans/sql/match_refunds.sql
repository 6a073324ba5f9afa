-- uses: transaction_gold_features
SELECT refund.transaction_id AS refund_id, customer_id, merchant_id, amount,
       refund.transaction_timestamp AS refund_time, charge_id, charge_time
FROM (FROM transaction_gold_features WHERE amount < 0) refund
LEFT JOIN LATERAL (
    SELECT transaction_id AS charge_id, transaction_timestamp AS charge_time
    FROM transaction_gold_features charge
    WHERE charge.customer_id = refund.customer_id AND charge.customer_id <> 'unknown'
      AND charge.merchant_id = refund.merchant_id AND charge.amount = -refund.amount
      AND charge.transaction_timestamp < refund.transaction_timestamp
      AND charge.transaction_timestamp >= refund.transaction_timestamp - INTERVAL 168 HOUR
    ORDER BY charge_time DESC, charge_id
    LIMIT 1
) ON true
