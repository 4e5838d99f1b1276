-- uses: stored
WITH judged AS (
    SELECT *, latitude = 0 AND longitude = 0 AS zero,
           abs(latitude) <= 90 AND abs(longitude) <= 180
               AND NOT isnan(latitude + longitude) AS possible
    FROM stored
), usual AS (
    SELECT station_id, local_day, latitude, longitude
    FROM judged
    WHERE possible AND NOT zero
    GROUP BY station_id, local_day, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY station_id, local_day ORDER BY count(*) DESC, latitude, longitude
    ) = 1
)
SELECT id, station_id, local_day,
       CASE WHEN r.latitude IS NULL OR r.longitude IS NULL THEN 'missing'
            WHEN r.latitude = u.longitude AND r.longitude = u.latitude
                 AND r.latitude <> r.longitude THEN 'swapped'
            WHEN zero THEN 'zero'
            WHEN NOT possible THEN 'impossible'
       END AS defect,
       u.latitude, u.longitude
FROM judged r JOIN usual u USING (station_id, local_day)
WHERE defect IS NOT NULL
