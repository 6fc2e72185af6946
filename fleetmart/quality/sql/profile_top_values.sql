SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell))::INT AS rank_no,
    cell AS value_text,
    count(*) AS occurrences
FROM source_cells
WHERE cell IS NOT NULL
GROUP BY table_name, column_name, cell
QUALIFY rank_no <= 5
