SELECT *,
    coalesce(actual_delivery_at, actual_departure_at + INTERVAL 12 HOUR) AS busy_until,
    list_count([actual_departure_at, actual_delivery_at]) + list_count([
        distance_actual_km, fuel_cost, driver_cost, toll_cost, maintenance_allocated_cost, other_cost, penalty_amount
    ]) AS optional_values
FROM deliveries
