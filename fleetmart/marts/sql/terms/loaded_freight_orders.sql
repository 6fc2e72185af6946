SELECT *
FROM (SELECT DISTINCT * FROM freight_orders)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
