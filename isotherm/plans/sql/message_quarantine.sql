-- uses: decoded
SELECT partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN NOT json_valid(decode(value, 'replace')) THEN 'not_object'
            WHEN json_type(decode(value, 'replace')) <> 'OBJECT' THEN 'not_object'
            ELSE 'incomplete'
       END AS reason,
       concat_ws(',',
           if(station_id IS NULL, 'station_id', NULL), if(name IS NULL, 'name', NULL),
           if(latitude IS NULL, 'latitude', NULL), if(longitude IS NULL, 'longitude', NULL),
           if(temperature IS NULL, 'temperature', NULL), if("timestamp" IS NULL, 'timestamp', NULL)
       ) AS null_fields,
       CAST(coalesce(octet_length(value), 0) AS INTEGER) AS value_bytes
FROM decoded JOIN topic_messages USING (partition_id, msg_offset)
WHERE null_fields <> ''
