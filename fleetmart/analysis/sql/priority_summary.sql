SELECT priority,
    count(*) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (on_time) / nullif(delivered_count, 0) AS on_time_delivery_rate,
    median(positive_delay) AS median_delay_minutes,
    quantile_cont(positive_delay, 0.9) AS p90_delay_minutes,
    sum(complete_revenue) AS total_net_revenue,
    sum(cost) AS total_delivery_cost,
    sum(profit) AS total_delivery_profit,
    total_delivery_profit / nullif(total_net_revenue, 0) AS group_margin_pct,
    avg((profit < 0)::INT) AS loss_making_delivery_rate,
    avg(has_breakdown::INT) AS breakdown_delivery_rate,
    avg(has_loading_delay::INT) AS loading_delay_delivery_rate
FROM trips
GROUP BY priority
