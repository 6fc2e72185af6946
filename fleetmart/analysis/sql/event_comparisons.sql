WITH kinds AS (
    SELECT unnest(['any_event', 'loading_delay', 'breakdown', 'traffic', 'weather', 'route_deviation']) AS event_type,
        unnest(range(1, 7)) AS place
), sides AS (
    SELECT event_type, comparison_group,
        count(delivery_id) AS deliveries_count,
        count(*) FILTER (delivered) AS delivered_count,
        count(*) FILTER (NOT on_time) / nullif(delivered_count, 0) AS late_delivery_rate,
        median(positive_delay) AS median_delay_minutes,
        quantile_cont(positive_delay, 0.9) AS p90_delay_minutes,
        sum(t.event_extra_cost) AS event_extra_cost,
        avg(profit) AS average_delivery_profit,
        avg((NOT complete)::INT) AS profit_missing_rate,
        avg((NOT delivered)::INT) AS delay_missing_rate
    FROM (SELECT *, unnest(['with', 'without']) AS comparison_group FROM kinds)
    LEFT JOIN trips t ON (comparison_group = 'with')
        = [event_count > 0, has_loading_delay, has_breakdown, has_traffic, has_weather, has_route_deviation][place]
    GROUP BY event_type, comparison_group
)
SELECT s.*,
    yes.late_delivery_rate - no.late_delivery_rate AS late_rate_absolute_difference,
    yes.late_delivery_rate / nullif(no.late_delivery_rate, 0) AS late_rate_relative_ratio
FROM sides s
JOIN sides yes ON yes.event_type = s.event_type AND yes.comparison_group = 'with'
JOIN sides no ON no.event_type = s.event_type AND no.comparison_group = 'without'
