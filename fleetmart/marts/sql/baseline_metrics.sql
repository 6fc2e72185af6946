SELECT (SELECT count(*) FROM loaded_freight_orders) AS orders_count,
    count(*) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (cancelled) AS cancelled_count,
    count(*) FILTER (on_time) / nullif(delivered_count, 0) AS on_time_delivery_rate,
    median(positive_delay) AS median_delay_minutes,
    quantile_cont(positive_delay, 0.9) AS p90_delay_minutes,
    count(*) FILTER (overloaded) AS operational_overload_count,
    sum(complete_revenue) AS total_net_revenue,
    sum(cost) AS total_delivery_cost,
    sum(profit) AS total_delivery_profit,
    total_delivery_profit / nullif(total_net_revenue, 0) AS group_margin_pct,
    avg((profit < 0)::INT) AS loss_making_delivery_rate,
    sum(loss) AS loss_amount,
    avg(complete::INT) AS data_completeness_rate,
    coalesce(sum(breakdown_event_count), 0)::BIGINT AS breakdown_count
FROM trips
