-- Each station's most frequent valid coordinates.
SELECT station_id, latitude, longitude
FROM stored_readings
WHERE station_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT isnan(latitude + longitude)
GROUP BY station_id, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, latitude, longitude) = 1
