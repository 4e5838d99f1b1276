-- uses: current_readings
SELECT poll_id, pos, station_id, temperature, name, latitude, longitude,
       time_text AS "timestamp", station_pos IS NOT NULL AS matched
FROM current_readings
