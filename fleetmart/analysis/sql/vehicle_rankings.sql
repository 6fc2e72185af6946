WITH entries AS (
    SELECT 'vehicle_breakdown_count_ranking' AS ranking, vehicle_id,
        breakdown_count::DOUBLE AS measure_value, deliveries_count::DOUBLE AS sample_size
    FROM vehicle_summary
    UNION ALL
    SELECT 'vehicle_breakdown_ranking', vehicle_id, breakdowns_per_10k_km, actual_distance_km
    FROM vehicle_summary
    WHERE actual_distance_km >= 10000
)
SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY measure_value DESC NULLS LAST, sample_size DESC, vehicle_id)
        AS rank_no,
    vehicle_id, measure_value, sample_size
FROM entries
QUALIFY rank_no <= 10
