SELECT export_id, table_name, h.cells AS header,
    (SELECT list(column_name ORDER BY position) FROM source_columns c WHERE c.table_name = h.table_name) AS declared,
    count(r.line_no) AS records,
    count(*) FILTER (ragged) AS ragged_records
FROM export_split_lines h
LEFT JOIN export_records r USING (export_id, table_name)
WHERE is_header
GROUP BY export_id, table_name, h.cells
