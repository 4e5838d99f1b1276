-- uses: hourly_means
WITH RECURSIVE polish(sweep, station_id, hour_start, mean, level, effect) AS (
    SELECT 0, station_id, hour_start, mean, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM hourly_means
    UNION ALL
    SELECT sweep + 1, station_id, hour_start, mean, new_level,
           median(mean - new_level) OVER (PARTITION BY hour_start)
    FROM (
        SELECT *, median(mean - effect) OVER (PARTITION BY station_id) AS new_level
        FROM polish WHERE sweep < 5
    )
)
SELECT station_id, count(*) AS hours, any_value(level) AS station_level
FROM polish
WHERE sweep = 5
GROUP BY ALL
