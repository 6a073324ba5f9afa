-- uses: transaction_gold_features
SELECT merchant_id, count(*) FILTER (amount > 0) AS charge_count,
       count(*) FILTER (amount < 0) AS refund_count, refund_count / charge_count AS refund_ratio,
       sum(amount) FILTER (amount > 0) AS charged_amount,
       sum(-amount) FILTER (amount < 0) AS refunded_amount
FROM transaction_gold_features
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING charge_count >= 10 AND refund_ratio > 0.5
