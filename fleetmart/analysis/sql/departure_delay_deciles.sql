WITH placed AS (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY departure_delay) - 1) // count(*) OVER () AS tenth
    FROM trips
    WHERE on_time IS NOT NULL AND departure_delay IS NOT NULL
)
SELECT tenth::INT AS decile,
    count(*) AS deliveries_count,
    min(departure_delay) AS min_departure_delay,
    max(departure_delay) AS max_departure_delay,
    avg((NOT on_time)::INT) AS late_delivery_rate,
    median(positive_delay) AS median_delay_minutes
FROM placed
GROUP BY tenth
