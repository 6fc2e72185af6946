SELECT maintenance_id, vehicle_id, started_at, odometer_km,
    lag(odometer_km) OVER (
        PARTITION BY vehicle_id ORDER BY started_at NULLS LAST, maintenance_id NULLS LAST, odometer_km NULLS LAST
    ) AS previous_odometer_km
FROM maintenance
WHERE vehicle_id IS NOT NULL
QUALIFY odometer_km < previous_odometer_km
