SELECT 'freight_orders' AS table_name, order_id AS record_id, 'requested_pickup_at' AS column_name,
    created_at AS first_at, requested_pickup_at AS second_at
FROM freight_orders WHERE created_at > requested_pickup_at
UNION ALL SELECT 'freight_orders', order_id, 'promised_delivery_at', requested_pickup_at, promised_delivery_at
FROM freight_orders WHERE requested_pickup_at >= promised_delivery_at
UNION ALL SELECT 'deliveries', delivery_id, 'actual_delivery_at', actual_departure_at, actual_delivery_at
FROM deliveries WHERE actual_departure_at > actual_delivery_at
UNION ALL SELECT 'route_events', event_id, 'event_end_at', event_at, event_end_at
FROM route_events WHERE event_at > event_end_at
UNION ALL SELECT 'maintenance', maintenance_id, 'completed_at', started_at, completed_at
FROM maintenance WHERE started_at > completed_at
