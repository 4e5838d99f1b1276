-- uses: timely_readings
WITH windows AS (
    SELECT station_id, temperature,
           time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM timely_readings
)
SELECT station_id, window_start, count(*) AS readings, min(temperature) AS min_temperature,
       avg(temperature) AS mean_temperature, max(temperature) AS max_temperature
FROM windows
GROUP BY ALL
