-- uses: daily_station_extremes
SELECT local_day,
       CAST(row_number() OVER (
           PARTITION BY local_day ORDER BY max_temperature DESC, max_at, station_id
       ) AS INTEGER) AS place,
       station_id, max_temperature, max_at
FROM daily_station_extremes
QUALIFY place <= 10
