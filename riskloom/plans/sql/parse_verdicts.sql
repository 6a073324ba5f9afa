WITH objects AS (
    SELECT reply_id, transaction_id, coalesce(response, '') AS response,
           CASE WHEN json_valid(response) THEN
               CASE WHEN json_type(response) = 'OBJECT' THEN response::JSON END
           END AS j
    FROM review_replies
), checked AS (
    SELECT *, j IS NOT NULL
        AND coalesce(json_type(j, 'decision'), 'VARCHAR') = 'VARCHAR'
        AND (json_type(j, 'confidence') IS NULL
             OR regexp_full_match(coalesce(j ->> 'confidence', ''),
                                  '[ \t\n\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\r]*')) AS parsed
    FROM objects
)
SELECT reply_id, transaction_id, parsed,
       CASE WHEN parsed AND lower(j ->> 'decision') IN ('approve', 'flag', 'block')
            THEN lower(j ->> 'decision') ELSE 'escalate' END AS decision,
       coalesce(CASE WHEN parsed THEN (j ->> 'confidence')::DOUBLE END, 0) AS confidence,
       CASE WHEN NOT parsed THEN 'LLM response parse failed — escalating. Raw: ' || response[:200]
            WHEN json_type(j, 'reasoning') = 'VARCHAR' THEN j ->> 'reasoning'
            ELSE 'No reasoning provided' END AS reasoning
FROM checked
