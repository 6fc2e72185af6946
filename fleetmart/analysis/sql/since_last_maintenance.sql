WITH departures AS (
    SELECT delivery_id, vehicle_id, planned_departure_at,
        odometer_at_observation_start_km + coalesce(sum(greatest(distance_actual_km, 0)) OVER earlier, 0) AS odometer
    FROM trips
    WINDOW earlier AS (
        PARTITION BY vehicle_id ORDER BY planned_departure_at, delivery_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT delivery_id, d.vehicle_id,
    maintenance_id AS last_maintenance_id,
    date_diff('microsecond', completed_at, planned_departure_at) / 86400e6 AS days_since_last_maintenance,
    odometer AS odometer_at_departure_km,
    odometer - odometer_km AS km_since_last_maintenance
FROM departures d
LEFT JOIN loaded_maintenance m
    ON m.vehicle_id = d.vehicle_id AND maintenance_status = 'completed' AND completed_at <= planned_departure_at
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY completed_at DESC, maintenance_id DESC) = 1
