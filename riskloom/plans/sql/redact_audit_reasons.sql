-- uses: audit_log_ingest
SELECT event_id,
       [coalesce(array_to_string(
            [if(regexp_full_match(piece, '\d([ -]?\d){12,18}'), '[card]', piece)
             FOR piece IN pieces], ''), '') FOR pieces IN split] AS reasons,
       len([piece FOR piece IN flatten(split)
            IF regexp_full_match(piece, '\d([ -]?\d){12,18}')])::INT AS masked_count
FROM (
    SELECT event_id, [regexp_extract_all(text, '\d(?:[ -]?\d)*|\D+') FOR text IN reasons] AS split
    FROM audit_log_ingest
)
