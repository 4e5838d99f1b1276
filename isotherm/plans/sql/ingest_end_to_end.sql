-- uses: current_readings
SELECT station_id, donor.name, donor.latitude, donor.longitude, temperature,
       instant AS "timestamp"
FROM current_readings
WHERE published
