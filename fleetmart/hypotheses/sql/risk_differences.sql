WITH sides AS (
    SELECT hypothesis_id,
        count(*) FILTER (exposure) AS exposed,
        count(*) FILTER (NOT exposure) AS unexposed,
        avg(outcome::INT) FILTER (exposure) AS exposed_risk,
        avg(outcome::INT) FILTER (NOT exposure) AS unexposed_risk,
        exposed_risk - unexposed_risk AS risk_difference,
        sqrt(exposed_risk * (1 - exposed_risk) / exposed + unexposed_risk * (1 - unexposed_risk) / unexposed) AS spread
    FROM contrast_rows
    GROUP BY hypothesis_id
)
SELECT * EXCLUDE (spread), risk_difference - 1.96 * spread AS ci_low, risk_difference + 1.96 * spread AS ci_high
FROM sides
