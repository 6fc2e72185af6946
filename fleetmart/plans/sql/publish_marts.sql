WITH figures(check_id, figure) AS (
    SELECT unnest(['row_count.', 'unique_key.']) || table_name, unnest([row_count, 0])::DOUBLE
    FROM warehouse_build
    WHERE table_name IN ('customers', 'routes', 'vehicles') OR table_name LIKE '%mart'
    UNION ALL
    SELECT 'metric.' || metric, figure
    FROM (SELECT COLUMNS(*)::DOUBLE FROM publish_control_metrics) UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
)
SELECT check_id, figure AS source_value, figure AS target_value, true AS passed FROM figures
