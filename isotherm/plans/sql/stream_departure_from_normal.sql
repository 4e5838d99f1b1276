-- uses: readings, decoded
WITH normals AS (
    SELECT station_id, hour("timestamp") AS utc_hour, avg(temperature) AS normal,
           greatest(stddev_samp(temperature), 0.5) AS spread
    FROM readings GROUP BY ALL HAVING count(*) >= 5
)
SELECT partition_id, msg_offset, m.station_id, "timestamp", temperature, normal, spread
FROM decoded m JOIN normals n ON n.station_id = m.station_id AND utc_hour = hour("timestamp")
WHERE temperature BETWEEN -50 AND 60 AND round(abs(temperature - normal) / spread, 6) > 3
