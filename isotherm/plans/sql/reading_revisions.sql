-- uses: polled_readings, response_triage
WITH sightings AS (
    SELECT r.*,
           min(polled_at) OVER (PARTITION BY feed_id, station_id, instant, temperature) AS new_at
    FROM polled_readings r JOIN response_triage USING (poll_id)
    WHERE verdict = 'accepted'
      AND station_id IS NOT NULL AND temperature IS NOT NULL AND instant IS NOT NULL
)
SELECT feed_id, station_id, instant AS "timestamp", count(DISTINCT temperature) AS versions,
       first(temperature ORDER BY polled_at, poll_id, item_pos, pos) AS first_temperature,
       last(temperature ORDER BY polled_at, poll_id, item_pos, pos) AS last_temperature,
       max(new_at) AS revised_at
FROM sightings
GROUP BY feed_id, station_id, instant
HAVING versions > 1
