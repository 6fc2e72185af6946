WITH fleet AS (
    SELECT vehicle_id FROM loaded_vehicles WHERE service_status <> 'retired'
), doors AS (
    SELECT vehicle_id, unnest([started_at, completed_at]) AS moment, unnest([1, -1]) AS change
    FROM loaded_maintenance
    JOIN fleet USING (vehicle_id)
    WHERE maintenance_status <> 'cancelled' AND completed_at > started_at
), stays AS (
    SELECT vehicle_id, moment AS since, lead(moment) OVER in_time AS till
    FROM doors
    GROUP BY vehicle_id, moment
    WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY moment)
    QUALIFY sum(sum(change)) OVER in_time > 0
), months AS (
    SELECT first_day::DATE AS calendar_month,
        timezone('UTC', timezone('Europe/Moscow', first_day)) AS opens,
        timezone('UTC', timezone('Europe/Moscow', first_day + INTERVAL 1 MONTH)) AS closes
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS observed(first_day)
), lost AS (
    SELECT calendar_month,
        (SELECT count(*) FROM fleet) AS fleet_vehicles,
        count(DISTINCT vehicle_id) AS serviced_vehicles,
        coalesce(sum(epoch(least(till, closes) - greatest(since, opens))) FILTER (since IS NOT NULL), 0) / 3600
            AS downtime_hours,
        epoch(closes - opens) / 3600 AS month_hours
    FROM months
    LEFT JOIN stays ON since < closes AND till > opens
    GROUP BY calendar_month, opens, closes
)
SELECT * EXCLUDE (month_hours),
    month_hours * fleet_vehicles AS available_hours,
    downtime_hours / nullif(available_hours, 0) AS maintenance_downtime_rate
FROM lost
