WITH keyed(table_name, key_columns, id, key) AS (
    SELECT 'customers', 'customer_name', customer_id, [customer_name] FROM customers
    UNION ALL SELECT 'routes', 'route_code', route_id, [route_code] FROM routes
    UNION ALL SELECT 'routes', 'origin_region,destination_region,route_class', route_id,
        [origin_region, destination_region, route_class] FROM routes
    UNION ALL SELECT 'drivers', 'driver_code', driver_id, [driver_code] FROM drivers
    UNION ALL SELECT 'vehicles', 'vehicle_code', vehicle_id, [vehicle_code] FROM vehicles
    UNION ALL SELECT 'deliveries', 'order_id', delivery_id, [order_id::TEXT] FROM deliveries
    UNION ALL SELECT 'route_events', 'delivery_id,event_at,event_type', event_id,
        [delivery_id::TEXT, event_at::TEXT, event_type] FROM route_events
)
SELECT *
FROM keyed
WHERE list_count(key) = len(key)
QUALIFY count(*) OVER (PARTITION BY key_columns, key) > 1
