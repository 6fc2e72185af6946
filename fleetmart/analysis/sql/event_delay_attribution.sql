WITH heaviest AS (
    SELECT delivery_id, event_type AS main_event_type, sum(delay_minutes)::BIGINT AS main_event_minutes
    FROM loaded_route_events
    GROUP BY delivery_id, event_type
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY main_event_minutes DESC, event_type) = 1
)
SELECT delivery_id, delay AS delay_minutes, event_delay_minutes,
    event_delay_minutes / delay AS event_attributed_delay_share,
    main_event_type, main_event_minutes
FROM trips
LEFT JOIN heaviest USING (delivery_id)
WHERE delay > 0
