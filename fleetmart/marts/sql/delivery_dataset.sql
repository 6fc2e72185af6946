SELECT delivery_id, customer_id, route_id, vehicle_id, priority, cargo_type, delivery_status,
    on_time AS is_on_time,
    NOT on_time AS is_late,
    distance_planned_km,
    distance_planned_km / 1000 AS distance_planned_1000km,
    has_loading_delay, loading_delay_minutes, has_traffic, has_weather, has_breakdown, has_route_deviation,
    overloaded AS operational_overload,
    complete AS financial_data_complete,
    profit < 0 AS is_loss_making,
    profit AS delivery_profit,
    net_revenue, customer_segment, route_class, vehicle_type,
    manufacture_year::INT AS manufacture_year,
    calendar_month
FROM model_trips
