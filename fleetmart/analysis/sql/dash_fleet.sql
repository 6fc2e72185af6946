SELECT vehicle_id, vehicle_type, calendar_month, deliveries_count, actual_distance_km, trip_hours, breakdown_count,
    breakdowns_per_10k_km, breakdowns_per_1000_trip_hours, downtime_hours, maintenance_events, maintenance_cost,
    late_delivery_rate,
    row_number() OVER (ORDER BY breakdown_count DESC, vehicle_id, calendar_month) AS list_position
FROM mart_vehicle_reliability
JOIN loaded_vehicles USING (vehicle_id)
