WITH limits AS (
    SELECT round(quantile_cont(profit::DOUBLE, 0.01) * 10000)::HUGEINT AS low,
        round(quantile_cont(profit::DOUBLE, 0.99) * 10000)::HUGEINT AS high,
        if(low = high, low - 5000, low) AS origin,
        if(low = high, 10000, high - low) AS width
    FROM trips
    HAVING low IS NOT NULL
), placed AS (
    SELECT (profit * 10000)::HUGEINT AS units,
        least((least(greatest(units, low), high) - origin) * 35 // width, 34) AS bin_no,
        units NOT BETWEEN low AND high AS outside
    FROM trips
    JOIN limits ON complete
)
SELECT b.bin_no::INT AS bin_no,
    (origin + width * b.bin_no / 35) / 10000 AS bin_low,
    (origin + width * (b.bin_no + 1) / 35) / 10000 AS bin_high,
    (SELECT count(*) FROM placed p WHERE p.bin_no = b.bin_no) AS deliveries_count,
    (SELECT count(*) FROM placed WHERE outside) AS outside_count
FROM (SELECT *, unnest(range(35)) AS bin_no FROM limits) b
