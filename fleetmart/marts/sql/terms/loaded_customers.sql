SELECT *
FROM (SELECT DISTINCT * FROM customers)
WHERE COLUMNS(* EXCLUDE (contract_end_date)) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
