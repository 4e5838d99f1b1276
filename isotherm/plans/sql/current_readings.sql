-- The first-item readings of accepted polls, each with the last station matched up to it.
-- uses: polled_readings, response_triage
SELECT r.*,
       first_value(station_pos IS NOT NULL) OVER poll AS published,
       last_value(
           CASE WHEN station_pos IS NOT NULL
                THEN struct_pack(station_id, name, latitude, longitude) END IGNORE NULLS
       ) OVER poll AS donor
FROM polled_readings r JOIN response_triage USING (poll_id)
WHERE verdict = 'accepted' AND item_pos = 0
WINDOW poll AS (PARTITION BY poll_id ORDER BY pos)
