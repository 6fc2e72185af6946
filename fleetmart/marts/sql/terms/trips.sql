WITH joined AS (
    SELECT d.*, o.* EXCLUDE (order_id), v.* EXCLUDE (vehicle_id),
        coalesce(e.event_count, 0) AS event_count,
        coalesce(e.event_delay_minutes, 0) AS event_delay_minutes,
        coalesce(e.loading_delay_minutes, 0) AS loading_delay_minutes,
        coalesce(e.unloading_delay_minutes, 0) AS unloading_delay_minutes,
        coalesce(e.traffic_delay_minutes, 0) AS traffic_delay_minutes,
        coalesce(e.weather_delay_minutes, 0) AS weather_delay_minutes,
        coalesce(e.breakdown_event_count, 0) AS breakdown_event_count,
        coalesce(e.route_deviation_event_count, 0) > 0 AS has_route_deviation,
        coalesce(e.event_extra_cost, 0) AS event_extra_cost
    FROM loaded_deliveries d
    JOIN loaded_freight_orders o ON o.order_id = d.order_id
    JOIN loaded_vehicles v ON v.vehicle_id = d.vehicle_id
    LEFT JOIN event_rollup e ON e.delivery_id = d.delivery_id
)
SELECT *,
    timezone('Europe/Moscow', timezone('UTC', planned_departure_at))::DATE AS calendar_date,
    date_trunc('month', calendar_date)::DATE AS calendar_month,
    delivery_status = 'delivered' AS delivered,
    delivery_status = 'failed' AS failed,
    delivery_status = 'cancelled' AS cancelled,
    if(delivered, actual_delivery_at <= promised_delivery_at, NULL) AS on_time,
    if(delivered, greatest(date_diff('minute', promised_delivery_at, actual_delivery_at), 0), NULL) AS delay,
    nullif(delay, 0) AS positive_delay,
    if(delivered, date_diff('minute', actual_departure_at, actual_delivery_at) / 60, NULL) AS cycle_hours,
    date_diff('minute', planned_departure_at, actual_departure_at) AS departure_delay,
    loading_delay_minutes > 0 AS has_loading_delay,
    traffic_delay_minutes > 0 AS has_traffic,
    weather_delay_minutes > 0 AS has_weather,
    breakdown_event_count > 0 AS has_breakdown,
    cargo_weight_kg / nullif(capacity_kg, 0) AS utilization,
    coalesce(utilization > 1 AND abs(cargo_weight_kg) * 100 <= abs(capacity_kg) * 105, false) AS overloaded,
    (quoted_revenue - penalty_amount)::DECIMAL(38, 2) AS net_revenue,
    fuel_cost + driver_cost + toll_cost + maintenance_allocated_cost + other_cost AS direct_cost,
    direct_cost IS NOT NULL AND penalty_amount IS NOT NULL AS complete,
    if(complete, net_revenue, NULL) AS complete_revenue,
    if(complete, direct_cost + event_extra_cost, NULL) AS cost,
    net_revenue - cost AS profit,
    if(complete, greatest(-profit, 0), NULL) AS loss
FROM joined
