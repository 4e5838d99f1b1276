-- A station's mean reading per clock hour.
-- uses: hourly_station_stats
SELECT station_id, hour_start, CAST(hour(hour_start + INTERVAL 8 HOUR) AS INTEGER) AS local_hour,
       mean_temperature AS mean
FROM hourly_station_stats
