WITH counted AS (
    SELECT table_name, id, count(*) OVER (PARTITION BY table_name) AS table_rows,
        count(id) OVER (PARTITION BY table_name, id) AS copies
    FROM source_rows
)
SELECT *, 'missing_primary_key' AS issue_type FROM counted WHERE id IS NULL
UNION ALL SELECT *, 'duplicate_primary_key' FROM counted WHERE copies > 1
UNION ALL SELECT *, 'non_positive_primary_key' FROM counted WHERE id <= 0
