SELECT *
FROM (SELECT DISTINCT * FROM vehicles)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY vehicle_id) = 1
