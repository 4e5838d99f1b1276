-- uses: hourly_means
WITH changes AS (
    SELECT station_id, round(later.mean - earlier.mean, 9) AS change,
           date_diff('hour', earlier.hour_start, later.hour_start) / 24 AS days
    FROM hourly_means AS earlier JOIN hourly_means AS later USING (station_id, local_hour)
    WHERE earlier.hour_start < later.hour_start
)
SELECT station_id, count(*) AS pairs, median(change / days) AS degrees_per_day,
       avg(sign(change)) AS tau
FROM changes
GROUP BY station_id
