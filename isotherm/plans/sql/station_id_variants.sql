-- uses: positions
WITH spellings AS (
    SELECT station_id, count(*) AS stored_rows,
           first_value(station_id) OVER (
               PARTITION BY lower(trim(station_id, ' ')) ORDER BY count(*) DESC, station_id
           ) AS usual_id
    FROM stored_readings
    WHERE station_id IS NOT NULL
    GROUP BY station_id
)
SELECT s.station_id, usual_id, stored_rows,
       own.latitude = usual.latitude AND own.longitude = usual.longitude AS same_site
FROM spellings s
LEFT JOIN positions own ON own.station_id = s.station_id
LEFT JOIN positions usual ON usual.station_id = s.usual_id
WHERE s.station_id <> usual_id
