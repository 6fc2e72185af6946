SELECT customer_id, route_id,
    count(*) AS deliveries_count,
    sum(complete_revenue) AS total_net_revenue,
    sum(cost) AS total_delivery_cost,
    sum(profit) AS total_delivery_profit,
    total_delivery_profit / nullif(total_net_revenue, 0) AS group_margin_pct,
    count(*) FILTER (profit < 0) AS loss_making_deliveries,
    sum(loss) AS loss_amount
FROM trips
WHERE complete
GROUP BY customer_id, route_id
