SELECT *, transaction_timestamp::DATE AS transaction_date, 'kaggle' AS dataset_source
FROM (
    SELECT *,
           CASE WHEN floor(time) + 1377993600 BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp((floor(time)::BIGINT + 1377993600) * 1000000)
           END AS transaction_timestamp
    FROM card_rows
)
