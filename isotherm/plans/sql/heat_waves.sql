-- uses: daily_station_extremes
WITH hot AS (
    SELECT *, local_day - CAST(
               row_number() OVER (PARTITION BY station_id ORDER BY local_day) AS INTEGER
           ) AS spell
    FROM daily_station_extremes WHERE max_temperature >= 32
)
SELECT station_id, min(local_day) AS first_day, max(local_day) AS last_day,
       CAST(count(*) AS INTEGER) AS days, max(max_temperature) AS peak_temperature,
       first(local_day ORDER BY max_temperature DESC, local_day) AS peak_day
FROM hot
GROUP BY station_id, spell
HAVING count(*) >= 3
