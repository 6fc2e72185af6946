WITH accepted(column_name, choices) AS (VALUES
    ('customer_segment', ['small', 'medium', 'enterprise']),
    ('route_class', ['regional', 'interregional', 'long_haul']),
    ('license_class', ['b', 'c', 'ce']),
    ('employment_status', ['active', 'leave', 'terminated']),
    ('vehicle_type', ['van', 'truck', 'refrigerated_truck']),
    ('fuel_type', ['diesel', 'petrol', 'electric', 'hybrid']),
    ('service_status', ['active', 'maintenance', 'retired']),
    ('cargo_type', ['general', 'fragile', 'refrigerated']),
    ('priority', ['standard', 'express']),
    ('order_status', ['created', 'assigned', 'completed', 'cancelled']),
    ('delivery_status', ['planned', 'in_transit', 'delivered', 'failed', 'cancelled']),
    ('event_type', ['traffic', 'weather', 'loading_delay', 'unloading_delay', 'breakdown', 'route_deviation']),
    ('severity', ['low', 'medium', 'high']),
    ('maintenance_type', ['scheduled', 'repair', 'inspection']),
    ('maintenance_status', ['scheduled', 'in_progress', 'completed', 'cancelled'])
)
SELECT table_name, column_name, id, cell AS unknown_value
FROM source_cells
JOIN accepted USING (column_name)
WHERE NOT list_contains(choices, cell)
