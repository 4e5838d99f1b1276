-- uses: stored
SELECT min(id) AS id, station_id, name, latitude, longitude, temperature, "timestamp", local_day,
       count(*) AS copies
FROM stored
WHERE station_id IS NOT NULL OR name IS NOT NULL OR latitude IS NOT NULL
   OR longitude IS NOT NULL OR temperature IS NOT NULL OR "timestamp" IS NOT NULL
GROUP BY ALL
