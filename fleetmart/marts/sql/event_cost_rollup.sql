SELECT delivery_id,
    count(*) AS event_count,
    count(*) - count(extra_cost) AS unknown_cost_events,
    coalesce(sum(extra_cost), 0) AS known_extra_cost,
    if(unknown_cost_events = 0, known_extra_cost, NULL) AS event_extra_cost
FROM (SELECT DISTINCT * FROM route_events)
WHERE delivery_id IS NOT NULL
GROUP BY delivery_id
