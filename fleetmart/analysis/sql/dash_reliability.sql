SELECT route_id, priority,
    count(*) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    avg(on_time::INT) AS on_time_delivery_rate,
    median(positive_delay) AS median_late_minutes,
    quantile_cont(positive_delay, 0.9) AS p90_late_minutes,
    count(*) FILTER (has_loading_delay) AS loading_delay_count,
    count(*) FILTER (has_traffic) AS traffic_count,
    count(*) FILTER (has_weather) AS weather_count,
    count(*) FILTER (has_breakdown) AS breakdown_count
FROM trips
GROUP BY route_id, priority
