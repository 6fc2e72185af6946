WITH thin_types AS (
    SELECT vehicle_type
    FROM model_trips
    WHERE complete
    GROUP BY vehicle_type
    HAVING count(*) FILTER (overloaded) < 30 OR count(*) FILTER (overloaded AND profit < 0) < 5
), sizes AS (
    SELECT hypothesis_id,
        count(outcome) AS observations,
        count(*) FILTER (outcome) AS events,
        count(*) FILTER (exposure) AS exposed,
        count(*) FILTER (NOT exposure) AS unexposed,
        count(*) FILTER (exposure AND outcome) AS exposed_events
    FROM contrast_rows
    GROUP BY hypothesis_id
    UNION ALL
    SELECT 'H4', count(*), coalesce(sum(breakdown_count), 0)::BIGINT, count(*) FILTER (serviced_before),
        count(*) FILTER (NOT serviced_before), coalesce(sum(breakdown_count) FILTER (serviced_before), 0)::BIGINT
    FROM model_months
    UNION ALL
    SELECT 'H5', coalesce(sum(size), 0)::BIGINT, 0, count(*) FILTER (size >= 90), count(*) FILTER (size < 90), 0
    FROM (SELECT count(*) AS size FROM model_trips WHERE complete GROUP BY customer_id)
)
SELECT *,
    CASE hypothesis_id
        WHEN 'H1' THEN least(exposed, unexposed) >= 200 AND events >= 350
        WHEN 'H2' THEN least(exposed, unexposed) >= 500 AND events >= 400
        WHEN 'H3' THEN least(exposed, unexposed) >= 100 AND events >= 350
        WHEN 'H4' THEN least(exposed, unexposed) > 0 AND events >= 180 AND observations >= 500
        WHEN 'H5' THEN exposed >= 10
        ELSE least(exposed, unexposed) >= 100 AND events >= 200 AND exposed_events >= 20
            AND NOT EXISTS (SELECT 1 FROM thin_types)
    END AS feasible
FROM sizes
