WITH manifests AS (
    SELECT export_id, metadata_json,
        if(json_valid(metadata_json), metadata_json, 'null')::JSON AS document,
        json_type(document) = 'OBJECT' AS readable,
        json_type(document, '$.row_counts') IS NOT DISTINCT FROM 'OBJECT' AS has_counts
    FROM exports
), flaws AS (
    SELECT export_id,
        unnest(['missing_metadata', 'unreadable_metadata', 'invalid_metadata', 'unknown_category']) AS issue_type,
        unnest([
            metadata_json IS NULL,
            metadata_json IS NOT NULL AND NOT readable,
            readable AND NOT has_counts,
            readable AND json_extract(document, '$.parameters.currency_code')::TEXT IS DISTINCT FROM '"RUB"'
        ]) AS applies
    FROM manifests
)
SELECT export_id, issue_type, 1::BIGINT AS affected_rows, []::TEXT[] AS mismatched_tables FROM flaws WHERE applies
UNION ALL
SELECT export_id, 'metadata_row_count_mismatch', count(*), list(table_name ORDER BY table_name)
FROM manifests
JOIN export_files USING (export_id)
WHERE has_counts
    AND try_cast(json_extract(document, '$.row_counts.' || table_name)::TEXT || '' AS DOUBLE) IS DISTINCT FROM records
GROUP BY export_id
