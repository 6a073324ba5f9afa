-- uses: transaction_gold_features
WITH RECURSIVE uses AS (
    SELECT customer_id, device_id, count(*) FILTER (label = 1) AS frauds
    FROM transaction_gold_features
    WHERE customer_id <> 'unknown'
    GROUP BY customer_id, device_id
), reach AS (
    SELECT customer_id, customer_id AS reached FROM uses
    UNION
    SELECT reach.customer_id, theirs.customer_id
    FROM reach
    JOIN uses ours ON ours.customer_id = reached
    JOIN uses theirs USING (device_id)
)
SELECT reach.customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
       sum(frauds)::BIGINT AS group_fraud_rows
FROM reach JOIN uses ON uses.customer_id = reached
GROUP BY reach.customer_id
