SELECT maintenance_id, vehicle_id, delivery_id
FROM maintenance
JOIN raw_deliveries USING (vehicle_id)
WHERE actual_departure_at < coalesce(completed_at, started_at) AND busy_until > started_at
