SELECT vehicle_id, vehicle_code, vehicle_type,
    2024 - manufacture_year::INT AS vehicle_age_years,
    count(delivery_id) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    sum(km) AS actual_distance_km,
    sum(hours) AS trip_hours,
    sum(breakdown_event_count)::BIGINT AS breakdown_count,
    count(*) FILTER (has_breakdown) AS breakdown_deliveries,
    10000 * breakdown_count / actual_distance_km AS breakdowns_per_10k_km,
    1000 * breakdown_count / trip_hours AS breakdowns_per_1000_trip_hours,
    count(maintenance_type) AS maintenance_events,
    count(*) FILTER (maintenance_type = 'scheduled') AS scheduled_maintenance_events,
    count(*) FILTER (maintenance_type = 'repair') AS repair_events,
    sum(cost_amount) AS maintenance_cost,
    sum(downtime) AS downtime_hours,
    avg(utilization) AS average_capacity_utilization,
    count(*) FILTER (NOT on_time) / nullif(delivered_count, 0) AS late_delivery_rate
FROM vehicle_activity
JOIN loaded_vehicles USING (vehicle_id)
GROUP BY 1, 2, 3, 4
