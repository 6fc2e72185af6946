SELECT *
FROM (SELECT DISTINCT * FROM maintenance)
WHERE COLUMNS(* EXCLUDE (completed_at, downtime_hours, issue_category)) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY maintenance_id) = 1
