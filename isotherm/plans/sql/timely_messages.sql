-- The keyed messages with a temperature that were sent within two hours of their timestamp.
-- uses: decoded
SELECT *
FROM decoded
WHERE station_id IS NOT NULL AND temperature IS NOT NULL
  AND sent_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 2 HOUR
