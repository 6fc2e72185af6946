SELECT table_name, column_name, issue_type, severity,
    count(*) AS affected_rows,
    coalesce(min(DISTINCT id, 5), []) AS sample_ids
FROM numbers_out_of_range
GROUP BY ALL
