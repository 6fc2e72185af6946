WITH members AS (
    SELECT 'vehicle_type' AS dimension, vehicle_type AS cohort, * FROM vehicle_summary
    UNION ALL
    SELECT 'age_band', if(vehicle_age_years <= 3, '0–3', if(vehicle_age_years <= 7, '4–7', '8+')) || ' years', *
    FROM vehicle_summary
    WHERE vehicle_age_years >= 0
)
SELECT dimension, cohort,
    count(*) AS vehicles_count,
    sum(m.deliveries_count)::BIGINT AS deliveries_count,
    sum(m.actual_distance_km) AS actual_distance_km,
    sum(m.trip_hours) AS trip_hours,
    sum(m.breakdown_count)::BIGINT AS breakdown_count,
    10000 * sum(m.breakdown_count)::DOUBLE / sum(m.actual_distance_km) AS breakdowns_per_10k_km,
    1000 * sum(m.breakdown_count) / sum(m.trip_hours) AS breakdowns_per_1000_trip_hours,
    sum(m.maintenance_events)::BIGINT AS maintenance_events,
    sum(m.maintenance_cost) AS maintenance_cost,
    sum(m.downtime_hours) AS downtime_hours
FROM members m
GROUP BY dimension, cohort
