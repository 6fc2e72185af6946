WITH stacked AS (
    SELECT vehicle_type,
        unnest(['H1', 'H2', 'H3', 'H6']) AS hypothesis_id,
        unnest([NOT on_time, NOT on_time, profit < 0, profit < 0]) AS outcome,
        unnest([has_loading_delay, priority = 'express', has_breakdown, overloaded]) AS exposure
    FROM model_trips
)
SELECT *
FROM (SELECT unnest(['H1', 'H2', 'H3', 'H6']) AS hypothesis_id)
LEFT JOIN (SELECT * FROM stacked WHERE outcome IS NOT NULL) USING (hypothesis_id)
