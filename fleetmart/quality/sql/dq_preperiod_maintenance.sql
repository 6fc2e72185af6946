WITH fleet AS (
    SELECT DISTINCT vehicle_id, (SELECT min(requested_pickup_at) FROM freight_orders) AS observation_start FROM vehicles
)
SELECT *
FROM fleet v
WHERE vehicle_id IS NOT NULL AND observation_start IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM maintenance m
    WHERE m.vehicle_id = v.vehicle_id AND maintenance_status = 'completed' AND completed_at < observation_start
)
