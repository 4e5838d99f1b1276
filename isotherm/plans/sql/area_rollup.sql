-- uses: readings, positions
WITH days AS (
    SELECT station_id, local_day, count(*) AS n,
           min(temperature) AS low, avg(temperature) AS mean, max(temperature) AS high
    FROM readings GROUP BY ALL
), zoomed AS (
    SELECT *, unnest([0, 1, 2]) AS zoom, unnest([4, 1, 0.25]) AS size
    FROM days JOIN positions USING (station_id)
)
SELECT zoom, CAST(floor(latitude / size) AS INTEGER) AS cell_y,
       CAST(floor(longitude / size) AS INTEGER) AS cell_x, local_day,
       count(*) AS stations, CAST(sum(n) AS BIGINT) AS readings,
       min(low) AS min_temperature, avg(mean) AS mean_temperature, max(high) AS max_temperature
FROM zoomed
GROUP BY ALL
