SELECT *, had_scheduled_maintenance_previous_month = 1 AS serviced_before
FROM vehicle_month_dataset
WHERE actual_distance_km > 0 AND trip_hours > 0 AND vehicle_type IN ('van', 'truck', 'refrigerated_truck')
