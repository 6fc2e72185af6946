-- The eight sources' columns in order. A question mark follows an optional column.
WITH layouts(table_name, layout) AS (VALUES
    ('customers', ['customer_id bigint', 'customer_name text', 'customer_segment text', 'industry text',
        'contract_start_date date', 'contract_end_date date ?', 'default_sla_hours smallint',
        'payment_terms_days smallint', 'is_active boolean']),
    ('routes', ['route_id bigint', 'route_code text', 'origin_region text', 'destination_region text',
        'standard_distance_km decimal(10,2)', 'standard_transit_hours decimal(8,2)', 'route_class text',
        'is_active boolean']),
    ('drivers', ['driver_id bigint', 'driver_code text', 'hire_date date', 'experience_years decimal(4,1)',
        'license_class text', 'home_region text', 'employment_status text']),
    ('vehicles', ['vehicle_id bigint', 'vehicle_code text', 'vehicle_type text', 'capacity_kg decimal(10,2)',
        'manufacture_year smallint', 'fuel_type text', 'fuel_consumption_l_100km decimal(6,2)',
        'odometer_at_observation_start_km decimal(12,2)', 'home_region text', 'service_status text']),
    ('freight_orders', ['order_id bigint', 'customer_id bigint', 'route_id bigint', 'created_at timestamp',
        'requested_pickup_at timestamp', 'promised_delivery_at timestamp', 'cargo_type text',
        'cargo_weight_kg decimal(10,2)', 'distance_planned_km decimal(10,2)', 'quoted_revenue decimal(14,2)',
        'priority text', 'order_status text']),
    ('deliveries', ['delivery_id bigint', 'order_id bigint', 'driver_id bigint', 'vehicle_id bigint',
        'planned_departure_at timestamp', 'actual_departure_at timestamp ?', 'actual_delivery_at timestamp ?',
        'distance_actual_km decimal(10,2) ?', 'delivery_status text', 'fuel_cost decimal(14,2) ?',
        'driver_cost decimal(14,2) ?', 'toll_cost decimal(14,2) ?', 'maintenance_allocated_cost decimal(14,2) ?',
        'other_cost decimal(14,2) ?', 'penalty_amount decimal(14,2) ?']),
    ('route_events', ['event_id bigint', 'delivery_id bigint', 'event_at timestamp', 'event_end_at timestamp ?',
        'event_type text', 'severity text', 'delay_minutes int', 'extra_cost decimal(14,2)', 'region text',
        'notes_code text ?']),
    ('maintenance', ['maintenance_id bigint', 'vehicle_id bigint', 'maintenance_type text', 'started_at timestamp',
        'completed_at timestamp ?', 'odometer_km decimal(12,2)', 'cost_amount decimal(14,2)',
        'downtime_hours decimal(10,2) ?', 'issue_category text ?', 'maintenance_status text'])
)
SELECT table_name, position, words[1] AS column_name, words[2] AS column_type, len(words) = 2 AS required,
    column_type LIKE '%int' OR column_type LIKE 'decimal%' AS is_number
FROM (SELECT table_name, generate_subscripts(layout, 1) AS position, string_split(unnest(layout), ' ') AS words FROM layouts)
