SELECT table_name, column_name,
    count(DISTINCT parent_id) AS missing_parents,
    count(*) AS affected_rows,
    coalesce(min(DISTINCT id, 5), []) AS sample_ids
FROM foreign_keys
WHERE NOT EXISTS (SELECT 1 FROM source_rows p WHERE p.table_name = parent AND p.id = parent_id)
GROUP BY ALL
