SELECT c.customer_id, c.customer_name, c.customer_segment,
    count(DISTINCT o.order_id) AS orders_count,
    count(delivery_id) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (cancelled) AS cancelled_count,
    avg(failed::INT) AS failed_rate,
    sum(complete_revenue) AS total_net_revenue,
    sum(profit) AS total_delivery_profit,
    total_delivery_profit / nullif(total_net_revenue, 0) AS group_margin_pct,
    count(*) FILTER (profit < 0) AS loss_making_deliveries,
    sum(loss) AS loss_amount,
    count(DISTINCT o.order_id) FILTER (o.priority = 'express') / orders_count AS express_share,
    count(*) FILTER (has_loading_delay) AS loading_delay_count,
    count(*) FILTER (has_breakdown) AS breakdown_count,
    count(*) FILTER (on_time) / nullif(delivered_count, 0) AS on_time_delivery_rate,
    if(deliveries_count >= 90, 'large', if(deliveries_count >= 30, 'medium', 'small')) || '_sample' AS volume_band
FROM loaded_customers c
JOIN loaded_freight_orders o ON o.customer_id = c.customer_id
LEFT JOIN trips t ON t.order_id = o.order_id
GROUP BY 1, 2, 3
HAVING deliveries_count > 0
