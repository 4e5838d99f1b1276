-- Every message with its six typed fields.
-- uses: message_fields
WITH typed AS (
    SELECT partition_id, msg_offset, key, text,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR text IN ('NaN', 'Infinity', '-Infinity') THEN CAST(text AS DOUBLE)
           END AS number,
           CASE WHEN key <> 'timestamp' THEN NULL
                WHEN type IN ('BIGINT', 'UBIGINT')
                    THEN try(make_timestamp(CAST(text AS BIGINT) * 1000000))
                WHEN regexp_matches(text, 'T.*[Z+-]')
                    THEN make_timestamp(epoch_us(TRY_CAST(text AS TIMESTAMPTZ)))
                WHEN contains(text, 'T') THEN TRY_CAST(text AS TIMESTAMP)
           END AS instant
    FROM message_fields
)
SELECT partition_id, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at,
       any_value(text) FILTER (key = 'station_id') AS station_id,
       any_value(text) FILTER (key = 'name') AS name,
       any_value(number) FILTER (key = 'latitude') AS latitude,
       any_value(number) FILTER (key = 'longitude') AS longitude,
       any_value(number) FILTER (key = 'temperature') AS temperature,
       any_value(instant) AS "timestamp"
FROM topic_messages LEFT JOIN typed USING (partition_id, msg_offset)
GROUP BY ALL
