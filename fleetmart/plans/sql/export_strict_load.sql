WITH typed AS (
    SELECT *,
        CASE column_type
            WHEN 'smallint' THEN try_cast(cell AS SMALLINT)::TEXT
            WHEN 'int' THEN try_cast(cell AS INT)::TEXT
            WHEN 'bigint' THEN try_cast(cell AS BIGINT)::TEXT
            WHEN 'decimal(4,1)' THEN try_cast(cell AS DECIMAL(4, 1))::TEXT
            WHEN 'decimal(6,2)' THEN try_cast(cell AS DECIMAL(6, 2))::TEXT
            WHEN 'decimal(8,2)' THEN try_cast(cell AS DECIMAL(8, 2))::TEXT
            WHEN 'decimal(10,2)' THEN try_cast(cell AS DECIMAL(10, 2))::TEXT
            WHEN 'decimal(12,2)' THEN try_cast(cell AS DECIMAL(12, 2))::TEXT
            WHEN 'decimal(14,2)' THEN try_cast(cell AS DECIMAL(14, 2))::TEXT
            ELSE cell
        END AS stored
    FROM export_cells
), judged AS (
    SELECT export_id,
        CASE WHEN export_id IN (SELECT export_id FROM export_schema_check WHERE issue_type = 'missing_table')
                THEN 'missing_file'
             WHEN export_id IN (SELECT export_id FROM export_metadata_check WHERE issue_type LIKE '%metadata')
                THEN 'bad_metadata'
             WHEN export_id IN (SELECT export_id FROM export_files WHERE header <> declared) THEN 'bad_header'
             WHEN export_id IN (SELECT export_id FROM export_records WHERE ragged)
                OR export_id IN (SELECT export_id FROM typed WHERE if(missing, required, NOT well_formed OR stored IS NULL))
                THEN 'bad_record'
             WHEN export_id IN (
                SELECT export_id FROM typed WHERE position = 1 GROUP BY export_id, table_name, stored HAVING count(*) > 1
             ) THEN 'duplicate_id'
             WHEN export_id IN (SELECT export_id FROM export_metadata_check WHERE issue_type LIKE '%mismatch')
                THEN 'count_mismatch'
             ELSE 'loaded' END AS outcome
    FROM exports
)
SELECT j.export_id, outcome,
    count(*) FILTER (position = 1) AS rows_loaded,
    sum(try_cast(stored AS DECIMAL(14, 2))) FILTER (column_name = 'quoted_revenue') AS quoted_revenue,
    (max(stored) FILTER (column_name = 'event_at'))[:19]::TIMESTAMP AS last_event_at
FROM judged j
LEFT JOIN typed t ON t.export_id = j.export_id AND outcome = 'loaded'
GROUP BY j.export_id, outcome
