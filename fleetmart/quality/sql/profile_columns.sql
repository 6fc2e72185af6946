WITH repeats AS (
    SELECT table_name, count(*) - count(DISTINCT cells) AS repeated FROM source_rows GROUP BY table_name
)
SELECT table_name, column_name,
    count(s.position) AS row_count,
    coalesce(max(repeated), 0) AS duplicate_rows,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS unique_count,
    min(number)::DOUBLE AS min_number,
    max(number)::DOUBLE AS max_number,
    quantile_cont(number::DOUBLE, 0.01) AS q01,
    quantile_cont(number::DOUBLE, 0.25) AS q25,
    quantile_cont(number::DOUBLE, 0.5) AS q50,
    quantile_cont(number::DOUBLE, 0.75) AS q75,
    quantile_cont(number::DOUBLE, 0.99) AS q99,
    (min(cell) FILTER (c.column_type = 'timestamp'))::TIMESTAMP AS min_time,
    (max(cell) FILTER (c.column_type = 'timestamp'))::TIMESTAMP AS max_time,
    min(cell) FILTER (c.column_type IN ('text', 'date', 'boolean')) AS min_text,
    max(cell) FILTER (c.column_type IN ('text', 'date', 'boolean')) AS max_text
FROM source_columns c
LEFT JOIN source_cells s USING (table_name, column_name)
LEFT JOIN repeats USING (table_name)
GROUP BY table_name, column_name
