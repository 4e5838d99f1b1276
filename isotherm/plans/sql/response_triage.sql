-- uses: bodies, listed_stations, polled_readings
WITH defects AS (
    SELECT poll_id FROM polled_readings r
    WHERE item_pos = 0 AND (
        NOT has_keys OR NOT described OR EXISTS (
            SELECT 1 FROM listed_stations s
            WHERE s.poll_id = r.poll_id AND NOT s.has_id
              AND (r.station_pos IS NULL OR s.pos < r.station_pos)
        )
    )
), verdicts AS (
    SELECT poll_id, doc,
           CASE WHEN status_code IS NULL THEN 'network'
                WHEN status_code <> 200 THEN 'http'
                WHEN doc IS NULL THEN 'unreadable'
                WHEN json_type(doc, '$.metadata.stations') = 'ARRAY'
                     AND json_type(doc, '$.items[0].readings') = 'ARRAY'
                     AND json_type(doc, '$.items[0].timestamp') IS NOT NULL
                     AND poll_id NOT IN (SELECT poll_id FROM defects) THEN 'accepted'
                ELSE 'broken'
           END AS verdict
    FROM bodies
)
SELECT poll_id, verdict,
       CASE WHEN verdict = 'accepted'
            THEN CAST(json_array_length(doc, '$.metadata.stations') AS INTEGER) END AS stations,
       CASE WHEN verdict = 'accepted'
            THEN CAST(json_array_length(doc, '$.items[0].readings') AS INTEGER) END AS readings
FROM verdicts
