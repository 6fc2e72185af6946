SELECT table_name, issue_type,
    CASE WHEN issue_type = 'missing_primary_key' THEN 'critical'
         WHEN issue_type = 'duplicate_primary_key' AND 20 * count(*) >= max(table_rows) THEN 'critical'
         ELSE 'error' END AS severity,
    count(*) AS affected_rows,
    coalesce(min(DISTINCT id, 5), []) AS sample_ids
FROM bad_ids
GROUP BY table_name, issue_type
