WITH residuals AS (
    SELECT customer_id, profit,
        profit - avg(profit) OVER (PARTITION BY route_id, priority, cargo_type, vehicle_type) AS residual
    FROM model_trips
    WHERE complete
), means AS (
    SELECT customer_id, count(*) AS n, avg(profit) AS mean_profit, avg(residual) AS m FROM residuals GROUP BY 1
), inside AS (
    SELECT sum((residual - m) ** 2) / nullif(count(*) - count(DISTINCT customer_id), 0) AS w
    FROM residuals JOIN means USING (customer_id)
), across AS (
    SELECT w, (sum(n * m * m) - (count(*) - 1) * w) / nullif(sum(n) - sum(n * n) / sum(n), 0) AS estimate,
        if(estimate < 0, 0, estimate) AS b
    FROM means, inside
    GROUP BY w
)
SELECT customer_id, n AS deliveries_count, mean_profit, m AS raw_effect,
    b / nullif(b + w / n, 0) AS weight,
    weight * m AS shrunk_effect,
    shrunk_effect - 1.96 * sqrt(weight * w / n) AS ci_low,
    shrunk_effect + 1.96 * sqrt(weight * w / n) AS ci_high
FROM means, across
