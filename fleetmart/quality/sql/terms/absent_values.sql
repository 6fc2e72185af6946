SELECT table_name, column_name, id
FROM source_cells
WHERE required AND (cell IS NULL OR regexp_full_match(cell, '[\t-\r\x{85}\pZ]*'))
