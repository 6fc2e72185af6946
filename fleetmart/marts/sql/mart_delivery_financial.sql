SELECT delivery_id, order_id, customer_id, route_id, priority, delivery_status,
    'RUB' AS currency_code,
    quoted_revenue, penalty_amount, net_revenue,
    fuel_cost, driver_cost, toll_cost, maintenance_allocated_cost, other_cost, event_extra_cost,
    complete AS financial_data_complete,
    cost AS total_delivery_cost,
    profit AS delivery_profit,
    profit / nullif(net_revenue, 0) AS margin_pct,
    profit < 0 AS is_loss_making
FROM trips
