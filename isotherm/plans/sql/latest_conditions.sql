-- uses: stored
SELECT station_id, name, latitude, longitude, temperature, "timestamp",
       "timestamp" < TIMESTAMP '2025-03-21 14:00:00' AS stale
FROM stored
WHERE station_id IS NOT NULL AND temperature BETWEEN -50 AND 60
  AND NOT isnan(temperature)
  AND "timestamp" <= TIMESTAMP '2025-03-21 16:00:00'
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY "timestamp" DESC, temperature DESC, id
) = 1
