SELECT table_name, column_name, count(*) AS affected_rows, coalesce(min(DISTINCT id, 5), []) AS sample_ids
FROM absent_values
GROUP BY ALL
