SELECT vehicle_id, calendar_month, delivery_id, delivered, on_time, utilization, has_breakdown, breakdown_event_count,
    if(delivered AND distance_actual_km > 0, distance_actual_km, NULL) AS km,
    if(cycle_hours > 0, cycle_hours, NULL) AS hours
FROM trips
UNION ALL BY NAME
SELECT vehicle_id,
    date_trunc('month', timezone('Europe/Moscow', timezone('UTC', started_at)))::DATE AS calendar_month,
    0 AS breakdown_event_count,
    maintenance_type, cost_amount,
    downtime_hours AS downtime
FROM loaded_maintenance
