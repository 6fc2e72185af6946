WITH stored(table_name, row_count) AS (
    SELECT 'customers', count(*) FROM loaded_customers
    UNION ALL SELECT 'routes', count(*) FROM loaded_routes
    UNION ALL SELECT 'drivers', count(*) FROM loaded_drivers
    UNION ALL SELECT 'vehicles', count(*) FROM loaded_vehicles
    UNION ALL SELECT 'freight_orders', count(*) FROM loaded_freight_orders
    UNION ALL SELECT 'route_events', count(*) FROM loaded_route_events SEMI JOIN trips USING (delivery_id)
    UNION ALL SELECT 'maintenance', count(*) FROM loaded_maintenance
    UNION ALL SELECT unnest(['deliveries', 'delivery_performance_mart', 'delivery_financial_mart']), count(*) FROM trips
    UNION ALL SELECT 'route_daily_mart', count(*) FROM mart_route_daily
    UNION ALL SELECT 'customer_monthly_mart', count(*) FROM mart_customer_monthly
    UNION ALL SELECT 'vehicle_reliability_mart', count(*) FROM mart_vehicle_reliability
    UNION ALL SELECT 'warehouse_metadata', 1
), received AS (
    SELECT table_name, count(cells) AS raw_rows
    FROM source_columns
    LEFT JOIN source_rows USING (table_name)
    WHERE position = 1
    GROUP BY table_name
)
SELECT table_name, row_count, raw_rows - row_count AS set_aside_rows
FROM stored
LEFT JOIN received USING (table_name)
