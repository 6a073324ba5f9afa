-- uses: investigation_queue
WITH answered AS (
    SELECT queue.*, reply_id, response
    FROM investigation_queue queue
    LEFT JOIN review_replies reply
        ON reply.transaction_id = queue.transaction_id AND response <> ''
       AND replied_at <= received_at AND replied_at > received_at - INTERVAL 3600 SECOND
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT request_id, transaction_id, reply_id IS NOT NULL AS cache_hit, reply_id, response,
       reply_id IS NULL AND 1 = row_number() OVER (
           PARTITION BY evidence, reply_id IS NULL ORDER BY received_at, request_id) AS needs_call
FROM answered
