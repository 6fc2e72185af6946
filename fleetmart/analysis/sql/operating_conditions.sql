WITH labelled AS (
    SELECT *,
        unnest(['weekday', 'season', 'cargo_type', 'load', 'detour']) AS dimension,
        unnest([
            lower(strftime(calendar_date, '%a')),
            ['winter', 'spring', 'summer', 'autumn'][quarter(calendar_month + INTERVAL 1 MONTH)],
            cargo_type,
            CASE WHEN utilization > 1 THEN if(overloaded, 'tolerated_overload', 'beyond_tolerance')
                 WHEN utilization > 0 THEN if(utilization <= 0.5, 'up_to_half', 'over_half') END,
            CASE WHEN distance_planned_km > 0 AND distance_actual_km > 0
                 THEN if(10 * distance_actual_km > 11 * distance_planned_km, 'with', 'without') END
        ]) AS condition
    FROM trips
)
SELECT dimension, condition,
    count(*) AS deliveries_count,
    count(*) FILTER (NOT on_time) / nullif(count(*) FILTER (delivered), 0) AS late_delivery_rate,
    quantile_cont(positive_delay, 0.9) AS p90_delay_minutes,
    avg(has_breakdown::INT) AS breakdown_delivery_rate,
    sum(cost) FILTER (delivered AND distance_actual_km > 0)
        / sum(distance_actual_km) FILTER (delivered AND complete AND distance_actual_km > 0) AS cost_per_actual_km,
    sum(profit) / nullif(sum(complete_revenue), 0) AS group_margin_pct
FROM labelled
WHERE condition IS NOT NULL
GROUP BY dimension, condition
