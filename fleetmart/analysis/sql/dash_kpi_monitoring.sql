SELECT unnest(['R1_express', 'R2_breakdown', 'R3_clients', 'R4_loading', 'R6_overload']) AS recommendation_id,
    unnest([
        count(*) FILTER (priority = 'express'),
        count(*) FILTER (has_breakdown),
        count(DISTINCT customer_id) FILTER (complete),
        count(*) FILTER (has_loading_delay),
        count(*) FILTER (utilization > 1)
    ]) AS sample_size,
    unnest([
        avg(on_time::INT) FILTER (priority = 'express'),
        avg((profit < 0)::INT) FILTER (has_breakdown),
        sum(profit) / nullif(sum(complete_revenue), 0),
        avg(loading_delay_minutes),
        avg(utilization) FILTER (utilization > 1)
    ]) AS primary_kpi,
    unnest([
        avg(on_time::INT) FILTER (priority = 'standard'),
        avg((profit < 0)::INT) FILTER (NOT has_breakdown),
        avg((profit < 0)::INT),
        avg(on_time::INT),
        max(utilization)
    ]) AS guardrail
FROM trips
UNION ALL
SELECT 'R5_maintenance', (SELECT count(*) FROM loaded_maintenance), avg(breakdowns_per_10k_km), avg(late_delivery_rate)
FROM mart_vehicle_reliability
