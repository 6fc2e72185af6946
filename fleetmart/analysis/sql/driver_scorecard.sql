SELECT driver_id, driver_code,
    count(delivery_id) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (on_time) / nullif(delivered_count, 0) AS on_time_delivery_rate,
    1.96 * sqrt(on_time_delivery_rate * (1 - on_time_delivery_rate) / delivered_count) AS on_time_margin_of_error,
    quantile_cont(positive_delay, 0.9) AS p90_delay_minutes,
    avg(failed::INT) FILTER (delivered OR failed OR cancelled) AS failed_delivery_rate,
    sum(profit) / nullif(sum(complete_revenue), 0) AS group_margin_pct,
    deliveries_count < 30 AS small_sample
FROM loaded_drivers
LEFT JOIN trips USING (driver_id)
GROUP BY driver_id, driver_code
