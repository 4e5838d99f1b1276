-- uses: stored, readings
WITH raw AS (
    SELECT station_id,
           count(*) FILTER (local_day < DATE '2025-03-19') AS deleted_rows,
           count(*) - deleted_rows AS kept_rows
    FROM stored GROUP BY station_id
), archive AS (
    SELECT station_id, count(DISTINCT date_trunc('hour', "timestamp")) AS hours,
           count(*) AS readings, avg(temperature) AS archive_mean
    FROM readings WHERE local_day < DATE '2025-03-19' GROUP BY station_id
)
SELECT raw.*, coalesce(hours, 0) AS archive_hours, coalesce(readings, 0) AS archive_readings,
       archive_mean
FROM raw LEFT JOIN archive USING (station_id)
