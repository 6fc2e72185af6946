WITH placed AS (
    SELECT *, unnest(['origin', 'destination']) AS dimension, unnest([origin_region, destination_region]) AS region
    FROM trips
    JOIN loaded_routes USING (route_id)
)
SELECT dimension, region,
    count(DISTINCT route_id) AS routes_count,
    count(DISTINCT customer_id) AS customers_count,
    count(*) AS deliveries_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (complete) AS complete_financial_count,
    count(*) FILTER (on_time) / nullif(delivered_count, 0) AS on_time_delivery_rate,
    1.96 * sqrt(on_time_delivery_rate * (1 - on_time_delivery_rate) / delivered_count) AS on_time_margin_of_error,
    median(positive_delay) AS median_delay_minutes,
    quantile_cont(positive_delay, 0.9) AS p90_delay_minutes,
    avg(failed::INT) FILTER (delivered OR failed OR cancelled) AS failed_delivery_rate,
    sum(complete_revenue) AS total_net_revenue,
    sum(profit) AS total_delivery_profit,
    sum(profit) / nullif(sum(complete_revenue), 0) AS group_margin_pct,
    sum(loss) AS loss_amount
FROM placed
GROUP BY 1, 2
