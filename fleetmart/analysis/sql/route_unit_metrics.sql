SELECT route_id, vehicle_type,
    count(*) AS deliveries_count,
    sum(cost) FILTER (delivered AND distance_actual_km > 0)
        / sum(distance_actual_km) FILTER (delivered AND complete AND distance_actual_km > 0) AS cost_per_actual_km,
    median(cycle_hours) FILTER (cycle_hours > 0) AS median_cycle_hours,
    quantile_cont(cycle_hours, 0.9) FILTER (cycle_hours > 0) AS p90_cycle_hours,
    avg((10 * distance_actual_km > 11 * distance_planned_km)::INT) FILTER (delivered AND distance_planned_km > 0)
        AS route_deviation_rate,
    avg(failed::INT) FILTER (delivered OR failed OR cancelled) AS failed_delivery_rate,
    avg(has_breakdown::INT) AS vehicle_breakdown_rate
FROM trips
GROUP BY route_id, vehicle_type
