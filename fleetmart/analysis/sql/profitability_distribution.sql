SELECT delivery_id, customer_id, route_id, priority, delivery_status, net_revenue,
    cost AS total_delivery_cost,
    profit AS delivery_profit,
    profit / nullif(net_revenue, 0) AS margin_pct,
    profit < 0 AS is_loss_making,
    complete AS financial_data_complete
FROM trips
