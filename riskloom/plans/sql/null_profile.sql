WITH cells AS (
    SELECT 'card_rows' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM card_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell IN ('nan', '-nan')
           AND (table_name = 'card_rows' OR column_name = 'amount')) AS nan_count,
       sum(count(*) - count(cell)) OVER (PARTITION BY table_name)::BIGINT AS table_null_count
FROM cells
GROUP BY table_name, column_name
