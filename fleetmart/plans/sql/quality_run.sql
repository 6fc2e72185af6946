WITH findings(check_name, severity, weight) AS (
    SELECT 'dq_primary_key', severity, affected_rows FROM dq_primary_key
    UNION ALL SELECT 'dq_required', 'error', affected_rows FROM dq_required
    UNION ALL SELECT 'dq_business_key', 'error', affected_rows FROM dq_business_key
    UNION ALL SELECT 'dq_foreign_key', 'error', affected_rows FROM dq_foreign_key
    UNION ALL SELECT 'dq_category', 'error', affected_rows FROM dq_category
    UNION ALL SELECT 'dq_numeric_ranges', severity, affected_rows FROM dq_numeric_ranges
    UNION ALL SELECT 'dq_chronology', 'error', 1 FROM dq_chronology
    UNION ALL SELECT 'dq_delivery_status', severity, 1 FROM dq_delivery_status
    UNION ALL SELECT 'dq_event_interval', 'error', 1 FROM dq_event_interval
    UNION ALL SELECT 'dq_odometer_sequence', 'error', 1 FROM dq_odometer_sequence
    UNION ALL SELECT 'dq_overload', severity, 1 FROM dq_overload
    UNION ALL SELECT 'dq_maintenance_overlap', 'error', 1 FROM dq_maintenance_overlap
    UNION ALL SELECT 'dq_preperiod_maintenance', 'error', 1 FROM dq_preperiod_maintenance
    UNION ALL SELECT 'dq_resource_overlap', 'warning', 1 FROM dq_resource_overlap
    UNION ALL SELECT 'dq_breakdown_repair', 'warning', 1 FROM dq_breakdown_repair
    UNION ALL SELECT 'empty_table', 'critical', 1 FROM source_columns ANTI JOIN source_rows USING (table_name)
        WHERE position = 1
)
SELECT check_name, severity,
    sum(weight)::BIGINT AS violations,
    if(bool_and(severity = 'warning') OVER (), 'passed_with_warnings', 'failed') AS status
FROM findings
GROUP BY check_name, severity
