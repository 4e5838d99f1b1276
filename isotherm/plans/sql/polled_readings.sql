-- The readings of every item, each with the first station of its poll that has its id.
-- uses: bodies, listed_stations
WITH items AS (
    SELECT poll_id, feed_id, polled_at,
           unnest(doc -> '$.items[*]') AS item,
           generate_subscripts(doc -> '$.items[*]', 1) - 1 AS item_pos
    FROM bodies
), entries AS (
    SELECT poll_id, feed_id, polled_at, item_pos, item ->> '$.timestamp' AS time_text,
           unnest(item -> '$.readings[*]') AS entry,
           generate_subscripts(item -> '$.readings[*]', 1) - 1 AS pos
    FROM items
), firsts AS (
    SELECT * FROM listed_stations WHERE has_id
    QUALIFY row_number() OVER (PARTITION BY poll_id, station_id ORDER BY pos) = 1
)
SELECT e.poll_id, e.feed_id, e.polled_at, item_pos, CAST(e.pos AS INTEGER) AS pos,
       entry ->> '$.station_id' AS station_id,
       TRY_CAST(CAST(entry -> '$.value' AS VARCHAR) AS DOUBLE) AS temperature,
       s.name, s.latitude, s.longitude, time_text,
       CASE WHEN regexp_matches(time_text, 'T.*[Z+-]')
                THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ)))
            WHEN contains(time_text, 'T') THEN TRY_CAST(time_text AS TIMESTAMP)
       END AS instant,
       json_type(entry, '$.station_id') IS NOT NULL
           AND json_type(entry, '$.value') IS NOT NULL AS has_keys,
       s.pos AS station_pos, s.described
FROM entries e
LEFT JOIN firsts s
    ON s.poll_id = e.poll_id AND s.station_id IS NOT DISTINCT FROM (entry ->> '$.station_id')
