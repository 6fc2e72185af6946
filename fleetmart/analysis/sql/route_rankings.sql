WITH entries AS (
    SELECT route_id,
        'route_' || unnest(['loss', 'margin', 'otd', 'p90', 'breakdown']) || '_ranking' AS ranking,
        unnest([loss_amount::DOUBLE, group_margin_pct, on_time_delivery_rate, p90_delay_minutes, breakdown_deliveries])
            AS measure_value,
        unnest([-1, 1, 1, -1, -1]) AS direction,
        unnest([deliveries_count, deliveries_count, delivered_count, delivered_count, deliveries_count]) AS sample_size
    FROM route_summary
)
SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY direction * measure_value NULLS LAST, sample_size DESC, route_id)
        AS rank_no,
    route_id, measure_value, sample_size
FROM entries
WHERE sample_size >= 30 OR ranking = 'route_loss_ranking'
QUALIFY rank_no <= 10
