SELECT route_id, route_code, origin_region, destination_region,
    count(*) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (on_time) / nullif(delivered_count, 0) AS on_time_delivery_rate,
    median(positive_delay) AS median_delay_minutes,
    quantile_cont(positive_delay, 0.9) AS p90_delay_minutes,
    count(*) FILTER (has_breakdown) AS breakdown_deliveries,
    count(*) FILTER (has_loading_delay) AS loading_delay_deliveries,
    sum(profit) AS total_delivery_profit,
    sum(profit) / nullif(sum(complete_revenue), 0) AS group_margin_pct,
    count(*) FILTER (profit < 0) AS loss_making_deliveries,
    sum(loss) AS loss_amount
FROM trips
JOIN loaded_routes USING (route_id)
GROUP BY 1, 2, 3, 4
