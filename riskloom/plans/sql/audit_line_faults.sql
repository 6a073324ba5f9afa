-- uses: checked_audit_lines
SELECT log_date, field, count(*) AS line_count, min(line_id) AS first_line_id
FROM (SELECT log_date, line_id, unnest(violations) AS field FROM checked_audit_lines)
GROUP BY log_date, field
