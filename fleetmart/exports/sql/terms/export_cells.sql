SELECT export_id, line_no, c.*,
    cells[list_position(header, column_name)] AS cell,
    cell IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AS missing,
    try_cast(cell AS DOUBLE) AS size,
    CASE WHEN is_number THEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
            AND (column_type LIKE 'decimal%' OR size = floor(size))
         WHEN column_type = 'boolean' THEN lower(cell) IN ('true', 'false', '1', '0')
         WHEN column_type = 'date' THEN strftime(try_strptime(cell, '%Y-%m-%d'), '%Y-%m-%d') = cell AND len(cell) = 10
         WHEN column_type = 'timestamp'
            THEN strftime(try_strptime(cell, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = cell AND len(cell) = 20
         ELSE true END IS TRUE AS well_formed
FROM export_records
JOIN source_columns c USING (table_name)
WHERE NOT ragged AND list_contains(header, column_name)
