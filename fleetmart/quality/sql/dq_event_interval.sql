SELECT event_id, delivery_id, event_at, event_end_at, planned_departure_at AS allowed_from, busy_until AS allowed_until
FROM route_events
JOIN raw_deliveries USING (delivery_id)
WHERE list_count([event_at, allowed_from, allowed_until]) = 3
    AND (event_at < allowed_from OR event_end_at > allowed_until)
