-- uses: message_fields
SELECT CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_day, key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
       END AS json_type,
       count(*) AS messages,
       key IN ('station_id', 'name', 'latitude', 'longitude', 'temperature', 'timestamp')
           AS declared
FROM message_fields JOIN topic_messages USING (partition_id, msg_offset)
GROUP BY ALL
