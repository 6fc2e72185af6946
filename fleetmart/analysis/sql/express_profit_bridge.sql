WITH amounts AS (
    SELECT route_id, priority,
        unnest([
            'quoted_revenue', 'penalty_amount', 'fuel_cost', 'driver_cost', 'toll_cost',
            'maintenance_allocated_cost', 'other_cost', 'event_extra_cost'
        ]) AS part,
        unnest([
            quoted_revenue, penalty_amount, fuel_cost, driver_cost, toll_cost,
            maintenance_allocated_cost, other_cost, event_extra_cost
        ]) AS amount
    FROM trips
    WHERE complete
), usual AS (
    SELECT route_id, part, avg(amount) AS usual_amount FROM amounts WHERE priority = 'standard' GROUP BY route_id, part
)
SELECT part,
    count(*) AS express_trips,
    avg(amount) AS express_mean,
    avg(usual_amount) AS standard_mean,
    if(part = 'quoted_revenue', 1, -1) * (express_mean - standard_mean) AS profit_effect
FROM amounts
JOIN usual USING (route_id, part)
WHERE priority = 'express'
GROUP BY part
