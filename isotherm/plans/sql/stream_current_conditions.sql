-- uses: decoded
SELECT station_id, name, latitude, longitude, temperature, "timestamp", sent_at
FROM decoded
WHERE station_id IS NOT NULL AND temperature BETWEEN -50 AND 60 AND "timestamp" <= sent_at
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY "timestamp" DESC, sent_at DESC, partition_id DESC, msg_offset DESC
) = 1
