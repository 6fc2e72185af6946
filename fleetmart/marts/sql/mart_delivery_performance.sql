SELECT delivery_id, order_id, customer_id, route_id, driver_id, vehicle_id, priority, cargo_type, delivery_status,
    created_at, requested_pickup_at, promised_delivery_at, planned_departure_at, actual_departure_at, actual_delivery_at,
    departure_delay AS departure_delay_minutes,
    cycle_hours AS delivery_cycle_hours,
    delay AS delay_minutes,
    on_time AS is_on_time,
    event_count, event_delay_minutes, loading_delay_minutes, unloading_delay_minutes, traffic_delay_minutes,
    weather_delay_minutes, breakdown_event_count, distance_planned_km, distance_actual_km,
    distance_actual_km / nullif(distance_planned_km, 0) - 1 AS distance_deviation_pct,
    cargo_weight_kg, capacity_kg,
    utilization AS capacity_utilization
FROM trips
