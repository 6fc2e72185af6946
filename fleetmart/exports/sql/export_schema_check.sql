SELECT export_id, table_name, 'missing_table' AS issue_type, '' AS column_name, 'critical' AS severity,
    1::BIGINT AS affected_rows
FROM exports
JOIN source_columns ON position = 1
ANTI JOIN export_files USING (export_id, table_name)
UNION ALL
SELECT export_id, table_name, 'empty_table', '', 'critical', 0 FROM export_files WHERE records = 0
UNION ALL
SELECT export_id, table_name, 'missing_column', column_name, 'critical', records
FROM export_files
JOIN source_columns USING (table_name)
WHERE NOT list_contains(header, column_name)
UNION ALL
SELECT export_id, table_name, 'unknown_columns', '', 'warning', records
FROM export_files
WHERE NOT list_has_all(declared, header)
UNION ALL
SELECT export_id, table_name, 'ragged_records', '', 'error', ragged_records FROM export_files WHERE ragged_records > 0
