-- uses: listed_stations
WITH RECURSIVE listings AS (
    SELECT station_id, latitude, longitude, min(polled_at) AS since
    FROM listed_stations
    WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), ids AS (
    SELECT station_id, min(since) AS first_listed FROM listings GROUP BY ALL
), reached(station_id, member) AS (
    SELECT station_id, station_id FROM ids
    UNION
    SELECT r.station_id, b.station_id
    FROM reached r
    JOIN listings a ON a.station_id = r.member
    JOIN listings b ON b.latitude = a.latitude AND b.longitude = a.longitude
)
SELECT r.station_id, own.first_listed,
       first(member ORDER BY kin.first_listed, member) AS lineage_id, count(*) AS lineage_size
FROM reached r
JOIN ids own ON own.station_id = r.station_id
JOIN ids kin ON kin.station_id = r.member
GROUP BY ALL
