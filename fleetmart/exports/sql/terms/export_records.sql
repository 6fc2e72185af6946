SELECT r.export_id, r.table_name, r.line_no, r.cells, h.cells AS header,
    len(r.cells) = 0 OR len(r.cells) <> len(h.cells) AS ragged
FROM export_split_lines r
JOIN export_split_lines h USING (export_id, table_name)
WHERE r.is_record AND h.is_header
