-- uses: stored, decoded
WITH target AS (
    SELECT station_id, "timestamp", id, struct_pack(name, latitude, longitude, temperature) AS held
    FROM stored
    WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature BETWEEN -50 AND 60
      AND NOT isnan(temperature)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, "timestamp" ORDER BY temperature DESC, id
    ) = 1
), winners AS (
    SELECT station_id, "timestamp", struct_pack(name, latitude, longitude, temperature) AS sent
    FROM decoded
    WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature BETWEEN -50 AND 60
    QUALIFY row_number() OVER (
        PARTITION BY station_id, "timestamp"
        ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC
    ) = 1
)
SELECT station_id, unnest(coalesce(sent, held)), "timestamp",
       CASE WHEN id IS NULL THEN 'inserted'
            WHEN sent IS NOT NULL AND sent IS DISTINCT FROM held THEN 'updated'
            ELSE 'kept'
       END AS action,
       id AS old_id
FROM target FULL JOIN winners USING (station_id, "timestamp")
