SELECT table_name, key_columns,
    count(DISTINCT key) AS duplicate_keys,
    count(*) AS affected_rows,
    coalesce(min(DISTINCT id, 5), []) AS sample_ids
FROM shared_business_keys
GROUP BY ALL
