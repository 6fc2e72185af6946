WITH services AS (
    SELECT vehicle_id, vehicle_type, completed_at AS began,
        lead(completed_at) OVER (PARTITION BY vehicle_id ORDER BY completed_at) AS next_service,
        TIMESTAMP '2023-12-31 21:00:00' AS opens, TIMESTAMP '2024-12-31 21:00:00' AS closes
    FROM loaded_maintenance
    JOIN loaded_vehicles USING (vehicle_id)
    WHERE maintenance_status = 'completed' AND completed_at IS NOT NULL
    GROUP BY vehicle_id, vehicle_type, completed_at
), broken AS (
    SELECT vehicle_id, event_at FROM loaded_route_events JOIN trips USING (delivery_id) WHERE event_type = 'breakdown'
), followed AS (
    SELECT services.*, min(event_at) AS next_breakdown
    FROM services
    LEFT JOIN broken
        ON broken.vehicle_id = services.vehicle_id AND event_at > began AND event_at >= opens AND event_at < closes
    GROUP BY ALL
), spells AS (
    SELECT vehicle_type, least(next_service, closes, next_breakdown) AS ended,
        ended = next_breakdown AS broke_down,
        greatest(floor(epoch(opens - began) / 86400), 0) AS entry_day,
        ceil(epoch(ended - began) / 86400)::INT AS exit_day
    FROM followed
    WHERE ended > began AND ended > opens
), steps AS (
    SELECT vehicle_type, day_no, count(*) AS at_risk, count(*) FILTER (broke_down AND exit_day = day_no) AS breakdowns
    FROM (SELECT DISTINCT vehicle_type, exit_day AS day_no FROM spells WHERE broke_down)
    JOIN spells USING (vehicle_type)
    WHERE entry_day < day_no AND day_no <= exit_day
    GROUP BY 1, 2
)
SELECT *,
    product(1 - breakdowns / at_risk) OVER so_far AS survival,
    nullif(survival, 0) * sqrt(sum(breakdowns / at_risk / nullif(at_risk - breakdowns, 0)) OVER so_far) AS std_error
FROM steps
WINDOW so_far AS (PARTITION BY vehicle_type ORDER BY day_no)
