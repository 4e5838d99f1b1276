-- uses: decoded, station_history
SELECT partition_id, msg_offset, m.station_id, version, h.name, h.latitude, h.longitude,
       CASE WHEN version IS NULL THEN 'unknown'
            WHEN m.name = h.name AND m.latitude = h.latitude AND m.longitude = h.longitude
                THEN 'same'
            ELSE 'differs'
       END AS status
FROM decoded m
LEFT JOIN station_history h ON h.station_id = m.station_id AND valid_from <= sent_at
WHERE m.station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY version DESC) = 1
