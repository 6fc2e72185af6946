WITH shares AS (
    SELECT 'table.' || c.table_name AS scope_name, count(cell) AS present, count(s.column_name) AS expected
    FROM source_columns c
    LEFT JOIN source_cells s USING (table_name, column_name)
    WHERE c.required
    GROUP BY scope_name
    UNION ALL
    SELECT 'group.delivered_required', sum(optional_values), 9 * count(*)
    FROM raw_deliveries
    WHERE delivery_status = 'delivered'
), rounded AS (
    SELECT scope_name, coalesce((2000000 * present + expected) // nullif(2 * expected, 0), 1000000) AS millionths
    FROM shares
)
SELECT scope_name, millionths / 1e6 AS completeness_rate FROM rounded
UNION ALL
SELECT 'overall', ((sum(millionths) + 4) // 8) / 1e6 FROM rounded WHERE scope_name LIKE 'table.%'
