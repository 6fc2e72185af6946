SELECT event_type,
    count(event_id) AS event_count,
    count(DISTINCT delivery_id) AS deliveries_count,
    sum(e.extra_cost) AS extra_cost,
    quantile_cont(delay_minutes::DOUBLE, 0.5) AS median_event_delay_minutes,
    quantile_cont(delay_minutes::DOUBLE, 0.9) AS p90_event_delay_minutes
FROM loaded_route_events e
GROUP BY event_type
