SELECT *
FROM (SELECT DISTINCT * FROM drivers)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY driver_id) = 1
