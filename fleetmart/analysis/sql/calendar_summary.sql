SELECT if(calendar_date IS NULL, 'month', 'day') AS grain,
    coalesce(calendar_date, calendar_month) AS period_start,
    count(*) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (cancelled) AS cancelled_count,
    count(*) FILTER (on_time) / nullif(delivered_count, 0) AS on_time_delivery_rate,
    failed_count / deliveries_count AS failed_rate,
    sum(complete_revenue) AS total_net_revenue,
    sum(cost) AS total_delivery_cost,
    sum(profit) AS total_delivery_profit,
    total_delivery_profit / nullif(total_net_revenue, 0) AS group_margin_pct,
    count(*) FILTER (profit < 0) AS loss_making_deliveries,
    sum(loss) AS loss_amount,
    count(*) FILTER (has_breakdown) AS breakdown_deliveries,
    count(*) FILTER (has_loading_delay) AS loading_delay_deliveries
FROM trips
GROUP BY GROUPING SETS ((calendar_date), (calendar_month))
