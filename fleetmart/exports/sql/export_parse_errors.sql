SELECT export_id, table_name, column_name, count(*) AS affected_rows, list(cell ORDER BY line_no)[:5] AS sample_values
FROM export_cells
WHERE NOT missing AND NOT well_formed
GROUP BY export_id, table_name, column_name
