SELECT c.*, id, cells[position] AS cell, if(is_number, try_cast(cell AS DECIMAL(38, 2)), NULL) AS number
FROM source_rows
JOIN source_columns c USING (table_name)
