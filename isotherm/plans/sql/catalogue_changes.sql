-- uses: bodies, first_entries
WITH turns AS (
    SELECT poll_id, feed_id, polled_at,
           lag(poll_id) OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id) AS previous_id
    FROM bodies
    WHERE json_type(doc, '$.metadata.stations') = 'ARRAY'
), later AS (
    SELECT poll_id, station_id, struct_pack(name, latitude, longitude) AS now FROM first_entries
), earlier AS (
    SELECT turns.poll_id, station_id, now AS was
    FROM turns JOIN later ON later.poll_id = previous_id
)
SELECT poll_id, station_id, feed_id, polled_at,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       now.name, now.latitude, now.longitude
FROM later FULL JOIN earlier USING (poll_id, station_id) JOIN turns USING (poll_id)
WHERE was IS DISTINCT FROM now
