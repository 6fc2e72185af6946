SELECT coalesce(30 * floor(days_since_last_maintenance / 30), -1)::INT AS from_days,
    count(*) AS deliveries_count,
    sum(breakdown_event_count)::BIGINT AS breakdown_count,
    sum(distance_actual_km) AS actual_distance_km,
    sum(cycle_hours) AS trip_hours,
    10000 * breakdown_count / actual_distance_km AS breakdowns_per_10k_km,
    1000 * breakdown_count / trip_hours AS breakdowns_per_1000_trip_hours
FROM trips
JOIN since_last_maintenance USING (delivery_id)
WHERE distance_actual_km > 0 AND cycle_hours > 0
GROUP BY from_days
