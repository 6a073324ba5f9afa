-- uses: clean_card_rows
SELECT sha256(array_to_string(list_transform([time, amount, v1, v2], lambda x:
           CASE WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
                ELSE regexp_replace(
                    list_filter(
                        list_transform(range(1, 17), lambda n: printf('%.' || n || 'e', x)),
                        lambda text: text::DOUBLE = x)[1],
                    'e\+?(-?)0*', 'E\1')
           END), '|')) AS transaction_id,
       transaction_date, transaction_timestamp, time, amount,
       normalised_amount, log_amount, hour_of_day,
       v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14,
       v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28,
       [v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14,
       v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28,
       normalised_amount, hour_of_day] AS features,
       label, dataset_source
FROM clean_card_rows
