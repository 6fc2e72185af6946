WITH RECURSIVE faulty(table_name, id) AS (
    SELECT DISTINCT * FROM (
        SELECT table_name, id FROM bad_ids
        UNION ALL SELECT table_name, id FROM absent_values
        UNION ALL SELECT table_name, id FROM shared_business_keys
        UNION ALL SELECT table_name, id FROM unknown_categories
        UNION ALL SELECT table_name, id FROM numbers_out_of_range WHERE severity = 'error'
        UNION ALL SELECT table_name, record_id FROM dq_chronology
        UNION ALL SELECT 'deliveries', delivery_id FROM dq_delivery_status
        UNION ALL SELECT 'maintenance', maintenance_id FROM dq_odometer_sequence
        UNION ALL SELECT 'maintenance', maintenance_id FROM dq_maintenance_overlap
        UNION ALL SELECT 'route_events', event_id FROM dq_event_interval
        UNION ALL SELECT 'freight_orders', order_id FROM dq_overload WHERE severity = 'error'
    )
), lost(table_name, id) AS (
    SELECT * FROM (
        SELECT * FROM faulty
        UNION ALL
        SELECT parent, parent_id FROM foreign_keys k ANTI JOIN source_rows p ON p.table_name = parent AND p.id = parent_id
    )
    UNION
    SELECT k.table_name, k.id FROM foreign_keys k JOIN lost l ON l.table_name = k.parent AND l.id = k.parent_id
)
SELECT t.table_name,
    count(r.table_name) AS raw_rows,
    count(f.table_name) AS faulty_rows,
    count(l.table_name) - faulty_rows AS orphaned_rows,
    raw_rows - count(l.table_name) AS kept_rows
FROM source_columns t
LEFT JOIN source_rows r ON r.table_name = t.table_name
LEFT JOIN faulty f ON f.table_name = r.table_name AND f.id IS NOT DISTINCT FROM r.id
LEFT JOIN lost l ON l.table_name = r.table_name AND l.id IS NOT DISTINCT FROM r.id
WHERE t.position = 1
GROUP BY t.table_name
