WITH facts AS (
    SELECT export_id, severity FROM export_schema_check
    UNION ALL BY NAME SELECT export_id, 'error' AS severity FROM export_parse_errors
    UNION ALL BY NAME SELECT export_id, 'error' AS severity FROM export_metadata_check
    UNION ALL BY NAME SELECT export_id, records AS file_records FROM export_files
)
SELECT export_id,
    count(file_records) AS files_found,
    coalesce(sum(file_records), 0)::BIGINT AS records,
    count(*) FILTER (severity = 'critical') AS critical_count,
    count(*) FILTER (severity = 'error') AS error_count,
    count(*) FILTER (severity = 'warning') AS warning_count,
    if(count(severity) = 0, 'passed', if(count(severity) = warning_count, 'passed_with_warnings', 'failed')) AS status
FROM exports
LEFT JOIN facts USING (export_id)
GROUP BY export_id
