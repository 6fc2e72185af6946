WITH repairs AS (
    SELECT * FROM loaded_maintenance
    WHERE maintenance_type = 'repair'
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, started_at ORDER BY maintenance_id) = 1
), broken AS (
    SELECT event_id, delivery_id, vehicle_id, route_id, event_at
    FROM loaded_route_events
    JOIN trips USING (delivery_id)
    WHERE event_type = 'breakdown'
)
SELECT broken.*, maintenance_id AS repair_id,
    nullif(count(maintenance_id) OVER (PARTITION BY maintenance_id), 0) AS breakdowns_served,
    epoch(started_at - event_at) / 3600 AS wait_hours,
    if(maintenance_status = 'completed' AND completed_at >= started_at, epoch(completed_at - event_at) / 3600, NULL)
        AS recovery_hours
FROM broken
ASOF LEFT JOIN repairs ON repairs.vehicle_id = broken.vehicle_id AND event_at <= started_at
