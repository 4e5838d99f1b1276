-- uses: current_readings
SELECT station_id, name, latitude, longitude, temperature, instant AS "timestamp"
FROM current_readings
