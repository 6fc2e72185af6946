SELECT *
FROM (SELECT DISTINCT * FROM deliveries)
WHERE COLUMNS(['delivery_id', 'order_id', 'driver_id', 'vehicle_id', 'planned_departure_at', 'delivery_status']) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY delivery_id) = 1
