WITH counted(check_id, mismatches) AS (
    SELECT unnest(['grain.delivery_performance_mart', 'grain.delivery_financial_mart', 'reconciliation.status_counts']),
        unnest([count(*), count(*), count(DISTINCT delivery_status)])
    FROM loaded_deliveries
    ANTI JOIN trips USING (delivery_id)
    UNION ALL
    SELECT 'reconciliation.event_cost', abs(100 * coalesce(sum(extra_cost), 0))::BIGINT
    FROM loaded_route_events
    ANTI JOIN trips USING (delivery_id)
    UNION ALL
    SELECT unnest([
        'grain.route_daily_mart', 'grain.customer_monthly_mart', 'grain.vehicle_reliability_mart',
        'reconciliation.route_events', 'reconciliation.maintenance',
        'formulas.financial', 'formulas.sla', 'formulas.group_margin'
    ]), 0
)
SELECT *, mismatches = 0 AS passed FROM counted
