SELECT export_id, table_name, line_no,
    line_no = min(line_no) OVER (PARTITION BY export_id, table_name) AS is_header,
    NOT is_header AND line_text <> '' AS is_record,
    if(
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+'),
        [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ],
        []
    ) AS cells
FROM export_lines
JOIN exports USING (export_id)
JOIN source_columns ON position = 1 AND file_name = table_name || '.csv'
