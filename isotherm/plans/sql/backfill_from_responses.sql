-- uses: polled_readings, response_triage, stored
SELECT station_id, name, latitude, longitude, temperature, instant AS "timestamp", poll_id
FROM polled_readings r JOIN response_triage USING (poll_id)
WHERE verdict = 'accepted'
  AND station_id IS NOT NULL AND temperature IS NOT NULL AND instant IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM stored s WHERE s.station_id = r.station_id AND s."timestamp" = r.instant
  )
QUALIFY row_number() OVER (
    PARTITION BY station_id, instant ORDER BY polled_at, poll_id, item_pos, pos
) = 1
