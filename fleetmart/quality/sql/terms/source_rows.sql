SELECT 'customers' AS table_name, customer_id AS id, list_value(UNPACK(COLUMNS(*)::TEXT)) AS cells FROM customers
UNION ALL SELECT 'routes', route_id, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM routes
UNION ALL SELECT 'drivers', driver_id, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM drivers
UNION ALL SELECT 'vehicles', vehicle_id, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM vehicles
UNION ALL SELECT 'freight_orders', order_id, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM freight_orders
UNION ALL SELECT 'deliveries', delivery_id, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM deliveries
UNION ALL SELECT 'route_events', event_id, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM route_events
UNION ALL SELECT 'maintenance', maintenance_id, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM maintenance
