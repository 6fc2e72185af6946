SELECT *
FROM (SELECT DISTINCT * FROM routes)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY route_id) = 1
