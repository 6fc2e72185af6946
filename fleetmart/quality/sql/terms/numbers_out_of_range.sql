WITH limits(columns, lowest, ceiling) AS (VALUES
    (['default_sla_hours'], 0.01, NULL),
    (['payment_terms_days', 'experience_years'], 0, NULL),
    (['standard_distance_km', 'distance_planned_km'], 0.01, 15000),
    (['distance_actual_km'], 0.01, 20000),
    (['standard_transit_hours'], 0.01, 500),
    (['capacity_kg', 'cargo_weight_kg'], 0.01, 100000),
    (['fuel_consumption_l_100km'], 0.01, 200),
    (['odometer_at_observation_start_km', 'odometer_km'], 0, 5000000),
    (['fuel_cost', 'driver_cost', 'toll_cost', 'maintenance_allocated_cost', 'other_cost', 'extra_cost'], 0, 5000000),
    (['quoted_revenue', 'penalty_amount', 'cost_amount'], 0, 10000000),
    (['delay_minutes'], 0, 43200),
    (['downtime_hours'], 0, 10000),
    (['manufacture_year'], 1980, NULL)
)
SELECT table_name, column_name, id,
    if(number > ceiling, if(column_name LIKE '%cost%', 'cost_outlier', 'suspicious_outlier'), 'invalid_numeric_value')
        AS issue_type,
    if(number > ceiling, 'warning', 'error') AS severity
FROM source_cells
JOIN (SELECT unnest(l.columns) AS column_name, lowest, ceiling FROM limits l) USING (column_name)
WHERE number < lowest OR number > ceiling OR column_name = 'manufacture_year' AND number > 2025
