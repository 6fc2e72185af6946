SELECT m.vehicle_id, m.calendar_month, m.breakdown_count, m.actual_distance_km, m.trip_hours,
    m.scheduled_maintenance_events, m.repair_events, v.vehicle_type,
    (year(m.calendar_month) - v.manufacture_year)::INT AS vehicle_age_years,
    coalesce(earlier.scheduled_maintenance_events, 0) AS lag_scheduled_maintenance_events,
    sign(lag_scheduled_maintenance_events)::INT AS had_scheduled_maintenance_previous_month
FROM mart_vehicle_reliability m
JOIN loaded_vehicles v ON v.vehicle_id = m.vehicle_id
ASOF LEFT JOIN mart_vehicle_reliability earlier
    ON earlier.vehicle_id = m.vehicle_id AND m.calendar_month > earlier.calendar_month
