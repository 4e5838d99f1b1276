-- uses: reading_steps
WITH holds AS (
    SELECT *, least(next_at, "timestamp" + INTERVAL 1 HOUR) AS until,
           local_day + INTERVAL 16 HOUR AS midnight
    FROM reading_steps
), pieces AS (
    SELECT station_id, local_day, temperature,
           epoch_us(least(until, midnight)) - epoch_us("timestamp") AS held
    FROM holds
    UNION ALL
    SELECT station_id, local_day + 1, temperature, epoch_us(until) - epoch_us(midnight)
    FROM holds WHERE until > midnight
)
SELECT station_id, local_day, sum(held) / 1e6 AS covered_seconds,
       sum(held * temperature) / sum(held) AS mean_temperature,
       sum(held * greatest(temperature - 24, 0)) / 3.6e9 AS degree_hours
FROM pieces
GROUP BY ALL
