WITH ranked AS (
    SELECT has_breakdown, rank() OVER (ORDER BY profit) + (count(*) OVER (PARTITION BY profit) - 1) / 2 AS mid_rank
    FROM model_trips
    WHERE complete
)
SELECT count(*) FILTER (has_breakdown) AS exposed,
    count(*) FILTER (NOT has_breakdown) AS unexposed,
    if(unexposed > 0, sum(mid_rank) FILTER (has_breakdown) - exposed * (exposed + 1) / 2, NULL) AS u_statistic,
    u_statistic / (exposed * unexposed) AS superiority,
    (u_statistic - exposed * unexposed / 2) / nullif(sqrt(var_samp(mid_rank) * exposed * unexposed / count(*)), 0)
        AS z_score
FROM ranked
