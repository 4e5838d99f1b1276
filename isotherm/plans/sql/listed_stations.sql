-- Every catalogue entry, with which of its keys are present.
-- uses: bodies
SELECT poll_id, CAST(number - 1 AS INTEGER) AS pos, feed_id, polled_at,
       entry ->> '$.id' AS station_id,
       entry ->> '$.name' AS name,
       TRY_CAST(CAST(entry -> '$.location.latitude' AS VARCHAR) AS DOUBLE) AS latitude,
       TRY_CAST(CAST(entry -> '$.location.longitude' AS VARCHAR) AS DOUBLE) AS longitude,
       json_type(entry, '$.id') IS NOT NULL AS has_id,
       json_type(entry, '$.name') IS NOT NULL
           AND json_type(entry, '$.location.latitude') IS NOT NULL
           AND json_type(entry, '$.location.longitude') IS NOT NULL AS described
FROM (
    SELECT poll_id, feed_id, polled_at,
           unnest(doc -> '$.metadata.stations[*]') AS entry,
           generate_subscripts(doc -> '$.metadata.stations[*]', 1) AS number
    FROM bodies
)
