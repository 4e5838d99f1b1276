-- uses: stored
WITH complete AS (
    SELECT id, station_id, "timestamp", struct_pack(name, latitude, longitude) AS identity
    FROM stored
    WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND name IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL
), owners AS (
    SELECT identity, station_id AS owner_id FROM complete GROUP BY identity, station_id
    QUALIFY row_number() OVER (PARTITION BY identity ORDER BY count(*) DESC, station_id) = 1
), marked AS (
    SELECT c.*, owner_id, owner_id <> station_id AND EXISTS (
               SELECT 1 FROM complete o
               WHERE o.station_id = owner_id AND o.identity = c.identity
                 AND o."timestamp" = c."timestamp"
           ) AS borrowed
    FROM complete c JOIN owners USING (identity)
), honest AS (
    SELECT station_id, "timestamp", arg_min(identity, id) AS repair
    FROM marked WHERE NOT borrowed GROUP BY ALL
)
SELECT id, b.station_id, owner_id, repair.name, repair.latitude, repair.longitude
FROM (SELECT * FROM marked WHERE borrowed) b
ASOF LEFT JOIN honest h ON b.station_id = h.station_id AND b."timestamp" > h."timestamp"
