SELECT o.customer_id,
    date_trunc('month', timezone('Europe/Moscow', timezone('UTC', o.requested_pickup_at)))::DATE AS calendar_month,
    count(DISTINCT o.order_id) AS orders_count,
    count(delivery_id) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (cancelled) AS cancelled_count,
    count(*) FILTER (on_time) / nullif(delivered_count, 0) AS on_time_delivery_rate,
    median(positive_delay) AS median_delay_minutes,
    sum(complete_revenue) AS total_net_revenue,
    sum(cost) AS total_delivery_cost,
    sum(profit) AS total_delivery_profit,
    total_delivery_profit / nullif(total_net_revenue, 0) AS group_margin_pct,
    count(*) FILTER (profit < 0) AS loss_making_deliveries,
    sum(loss) AS loss_amount,
    count(DISTINCT o.order_id) FILTER (o.priority = 'express') / orders_count AS express_order_share,
    count(*) FILTER (has_breakdown) AS breakdown_delivery_count,
    count(*) FILTER (has_loading_delay) AS loading_delay_delivery_count
FROM loaded_freight_orders o
LEFT JOIN trips t ON t.order_id = o.order_id
GROUP BY 1, 2
