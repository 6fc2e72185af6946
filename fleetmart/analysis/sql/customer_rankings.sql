WITH entries AS (
    SELECT customer_id, deliveries_count AS sample_size,
        'customer_' || unnest(['loss_ranking', 'negative_margin', 'large_low_margin', 'high_express', 'small_sample'])
            AS ranking,
        unnest([loss_amount::DOUBLE, group_margin_pct, group_margin_pct, express_share, deliveries_count])
            AS measure_value,
        unnest([-1, 1, 1, -1, 1]) AS direction,
        unnest([true, group_margin_pct < 0, deliveries_count >= 90, true, deliveries_count < 30]) AS admitted
    FROM customer_summary
)
SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY direction * measure_value NULLS LAST, sample_size DESC, customer_id)
        AS rank_no,
    customer_id, measure_value, sample_size
FROM entries
WHERE admitted
QUALIFY rank_no <= 10 OR ranking = 'customer_small_sample'
