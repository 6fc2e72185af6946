SELECT 'customers' AS table_name, customer_id AS record_id, 'reversed_contract' AS issue_type
FROM customers WHERE contract_end_date < contract_start_date
UNION ALL
SELECT 'routes', route_id, 'same_region' FROM routes WHERE origin_region = destination_region
UNION ALL
SELECT 'drivers', driver_id, 'hired_after_period' FROM drivers WHERE hire_date > DATE '2024-12-31'
UNION ALL
SELECT 'freight_orders', order_id, 'missing_delivery'
FROM freight_orders ANTI JOIN deliveries USING (order_id)
WHERE order_status IN ('assigned', 'completed')
UNION ALL
SELECT 'maintenance', maintenance_id, 'incomplete_completion'
FROM maintenance WHERE maintenance_status = 'completed' AND (completed_at IS NULL OR downtime_hours IS NULL)
UNION ALL
SELECT 'maintenance', maintenance_id, 'overlapping_visit'
FROM maintenance later
WHERE EXISTS (
    SELECT 1 FROM maintenance earlier
    WHERE earlier.vehicle_id = later.vehicle_id AND earlier.completed_at > later.started_at AND (
        earlier.started_at < later.started_at
        OR earlier.started_at = later.started_at AND earlier.maintenance_id < later.maintenance_id
    )
)
