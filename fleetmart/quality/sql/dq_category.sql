SELECT table_name, column_name, unknown_value, count(*) AS affected_rows, coalesce(min(DISTINCT id, 5), []) AS sample_ids
FROM unknown_categories
GROUP BY ALL
