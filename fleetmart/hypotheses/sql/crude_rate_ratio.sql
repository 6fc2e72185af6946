SELECT count(*) FILTER (serviced_before) AS exposed_months,
    coalesce(sum(breakdown_count) FILTER (serviced_before), 0)::BIGINT AS exposed_breakdowns,
    sum(actual_distance_km) FILTER (serviced_before) AS exposed_km,
    count(*) FILTER (NOT serviced_before) AS unexposed_months,
    coalesce(sum(breakdown_count) FILTER (NOT serviced_before), 0)::BIGINT AS unexposed_breakdowns,
    sum(actual_distance_km) FILTER (NOT serviced_before) AS unexposed_km,
    (exposed_breakdowns / exposed_km) / (nullif(unexposed_breakdowns, 0) / unexposed_km) AS rate_ratio
FROM model_months
