-- uses: reading_steps
WITH grid AS (
    SELECT *, unnest(generate_series(
               date_trunc('hour', "timestamp"), "timestamp" + INTERVAL 3 HOUR, INTERVAL 15 MINUTE
           )) AS grid_time
    FROM reading_steps
)
SELECT station_id, grid_time, temperature, true AS observed FROM grid WHERE grid_time = "timestamp"
UNION ALL
SELECT station_id, grid_time,
       temperature + (next_value - temperature) * (epoch_us(grid_time) - epoch_us("timestamp"))
           / (epoch_us(next_at) - epoch_us("timestamp")),
       false
FROM grid
WHERE grid_time > "timestamp" AND grid_time < next_at AND next_at <= "timestamp" + INTERVAL 3 HOUR
