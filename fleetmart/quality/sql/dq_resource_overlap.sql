WITH bookings AS (
    SELECT unnest(['vehicle_id', 'driver_id']) AS resource_name, unnest([vehicle_id, driver_id]) AS resource_id,
        delivery_id, actual_departure_at, busy_until
    FROM raw_deliveries
    WHERE actual_departure_at IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY actual_departure_at, busy_until, delivery_id NULLS LAST) AS place
    FROM bookings
    WHERE resource_id IS NOT NULL
), compared AS (
    SELECT *, max({'until': busy_until, 'earliness': -place, 'id': delivery_id}) OVER earlier AS holder
    FROM numbered
    WINDOW earlier AS (
        PARTITION BY resource_name, resource_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT resource_name, resource_id, delivery_id, holder.id AS prior_delivery_id, holder.until AS prior_end_at
FROM compared
WHERE actual_departure_at < holder.until
