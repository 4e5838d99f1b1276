-- The recurrence unrolled into a weighted sum. Readings older than 64 half-lives weigh nothing.
-- uses: readings
WITH weighted AS (
    SELECT *, epoch_us("timestamp") AS micros,
           1 - coalesce(pow(0.5, (micros - lag(micros) OVER (
               PARTITION BY station_id ORDER BY "timestamp"
           )) / 3.6e9), 0) AS weight
    FROM readings
)
SELECT r.station_id, r."timestamp", r.temperature,
       sum(p.weight * p.temperature * pow(0.5, (r.micros - p.micros) / 3.6e9)) AS smoothed
FROM weighted r
JOIN weighted p
    ON p.station_id = r.station_id AND p.micros BETWEEN r.micros - 64 * 3600000000 AND r.micros
GROUP BY ALL
