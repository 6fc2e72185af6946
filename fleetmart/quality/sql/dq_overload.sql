SELECT delivery_id, order_id, vehicle_id,
    cargo_weight_kg / nullif(capacity_kg, 0) AS capacity_utilization,
    if(abs(cargo_weight_kg) * 100 <= abs(capacity_kg) * 105, 'operational_overload', 'artificial_overload') AS issue_type,
    if(issue_type = 'operational_overload', 'warning', 'error') AS severity
FROM deliveries
JOIN freight_orders USING (order_id)
JOIN vehicles USING (vehicle_id)
WHERE capacity_utilization > 1 OR capacity_kg = 0 AND cargo_weight_kg > 0
