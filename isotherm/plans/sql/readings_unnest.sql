-- uses: current_readings
SELECT poll_id, pos, station_id, temperature FROM current_readings
