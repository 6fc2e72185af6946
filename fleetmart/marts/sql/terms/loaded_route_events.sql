SELECT *
FROM (SELECT DISTINCT * FROM route_events)
WHERE COLUMNS(* EXCLUDE (event_end_at, notes_code)) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY event_id) = 1
