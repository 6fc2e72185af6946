SELECT event_id, e.delivery_id, d.vehicle_id, event_at
FROM route_events e
LEFT JOIN deliveries d ON d.delivery_id = e.delivery_id
WHERE event_type = 'breakdown' AND NOT EXISTS (
    SELECT 1 FROM maintenance m WHERE m.vehicle_id = d.vehicle_id AND maintenance_type = 'repair' AND started_at >= event_at
)
