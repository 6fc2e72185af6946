WITH entries AS (
    SELECT * FROM (SELECT DISTINCT * FROM fleet_periods)
    WHERE period_id IS NOT NULL AND vehicle_id IS NOT NULL AND entered_on IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY period_id) = 1
), listed AS (
    SELECT DISTINCT vehicle_id, date_trunc('month', business_day)::DATE AS calendar_month,
        timezone('UTC', timezone('Europe/Moscow', business_day)) AS opens, opens + INTERVAL 1 DAY AS closes
    FROM entries
    JOIN loaded_vehicles USING (vehicle_id)
    JOIN range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) AS observed(business_day)
        ON business_day >= entered_on AND business_day < coalesce(left_on, 'infinity')
), doors AS (
    SELECT vehicle_id, unnest([started_at, completed_at]) AS moment, unnest([1, -1]) AS change
    FROM loaded_maintenance
    WHERE maintenance_status <> 'cancelled' AND completed_at > started_at
), stays AS (
    SELECT vehicle_id, moment AS since, lead(moment) OVER in_time AS till
    FROM doors
    GROUP BY vehicle_id, moment
    WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY moment)
    QUALIFY sum(sum(change)) OVER in_time > 0
), daily AS (
    SELECT listed.vehicle_id, calendar_month,
        sum(epoch(least(till, closes) - greatest(since, opens))) FILTER (since IS NOT NULL) AS lost_seconds
    FROM listed
    LEFT JOIN stays ON stays.vehicle_id = listed.vehicle_id AND since < closes AND till > opens
    GROUP BY listed.vehicle_id, calendar_month, opens
)
SELECT calendar_month,
    count(DISTINCT vehicle_id) AS fleet_vehicles,
    count(DISTINCT vehicle_id) FILTER (lost_seconds > 0) AS serviced_vehicles,
    coalesce(sum(lost_seconds), 0) / 3600 AS downtime_hours,
    24 * count(*)::DOUBLE AS available_hours,
    downtime_hours / available_hours AS maintenance_downtime_rate
FROM daily
GROUP BY 1
