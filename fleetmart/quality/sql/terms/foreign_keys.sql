WITH parents AS (SELECT table_name AS parent, column_name FROM source_columns WHERE position = 1)
SELECT table_name, column_name, id, parent, number::BIGINT AS parent_id
FROM source_cells
JOIN parents USING (column_name)
WHERE position > 1 AND cell IS NOT NULL
