SELECT count(*) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (failed) AS failed_count,
    avg(on_time::INT) AS on_time_delivery_rate,
    sum(net_revenue) AS total_net_revenue,
    sum(profit) AS total_delivery_profit,
    total_delivery_profit / nullif(total_net_revenue, 0) AS group_margin_pct,
    avg((profit < 0)::INT) AS loss_making_rate,
    avg(failed::INT) AS failed_rate
FROM trips
