WITH written(table_name) AS (
    SELECT if(grain = 'day', 'daily', 'monthly') FROM calendar_summary
    UNION ALL SELECT 'profitability' FROM trips
    UNION ALL SELECT 'priority' FROM priority_summary
    UNION ALL SELECT 'routes' FROM route_summary
    UNION ALL SELECT 'customers' FROM customer_summary
    UNION ALL SELECT 'vehicles' FROM vehicle_summary
    UNION ALL SELECT 'event_comparisons' FROM event_comparisons
    UNION ALL SELECT 'event_type_costs' FROM event_type_costs
    UNION ALL SELECT 'profitability_segments' FROM profitability_segments
    UNION ALL SELECT if(dimension = 'age_band', 'vehicle_ages', 'vehicle_types') FROM fleet_cohort_summary
    UNION ALL SELECT ranking FROM route_rankings
    UNION ALL SELECT ranking FROM customer_rankings
    UNION ALL SELECT ranking FROM vehicle_rankings
), expected AS (
    SELECT unnest([
        'daily', 'monthly', 'profitability', 'priority', 'routes', 'customers', 'vehicles', 'event_comparisons',
        'event_type_costs', 'profitability_segments', 'vehicle_types', 'vehicle_ages',
        'route_loss_ranking', 'route_margin_ranking', 'route_otd_ranking', 'route_p90_ranking', 'route_breakdown_ranking',
        'customer_loss_ranking', 'customer_negative_margin', 'customer_large_low_margin', 'customer_high_express',
        'customer_small_sample', 'vehicle_breakdown_count_ranking', 'vehicle_breakdown_ranking'
    ]) AS table_name
)
SELECT table_name, count(w.table_name) AS row_count
FROM expected
LEFT JOIN written w USING (table_name)
GROUP BY table_name
