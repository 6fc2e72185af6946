SELECT delivery_id, 'invalid_status_pair' AS issue_type, 'critical' AS severity, delivery_status, order_status
FROM deliveries
LEFT JOIN freight_orders USING (order_id)
WHERE (order_status = CASE WHEN delivery_status IN ('planned', 'in_transit') THEN 'assigned'
                           WHEN delivery_status IN ('delivered', 'failed') THEN 'completed'
                           WHEN delivery_status = 'cancelled' THEN 'cancelled' END) IS NOT TRUE
UNION ALL
SELECT delivery_id, 'missing_status_required_value', 'error', delivery_status, NULL
FROM raw_deliveries
WHERE delivery_status = 'delivered' AND optional_values < 9
UNION ALL
SELECT delivery_id, 'status_completion_conflict', 'error', delivery_status, NULL
FROM deliveries
WHERE delivery_status <> 'delivered' AND actual_delivery_at IS NOT NULL
UNION ALL
SELECT delivery_id, 'missing_failed_reason', 'error', delivery_status, NULL
FROM deliveries d
WHERE delivery_status = 'failed'
    AND NOT EXISTS (SELECT 1 FROM route_events e WHERE e.delivery_id = d.delivery_id AND event_type IS NOT NULL)
