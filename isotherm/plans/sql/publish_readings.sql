-- uses: current_readings
SELECT station_id, temperature, donor.name, donor.latitude, donor.longitude,
       time_text AS "timestamp"
FROM current_readings
WHERE published
