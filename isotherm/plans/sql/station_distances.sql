-- The distance between different stations less than a degree of latitude apart.
-- uses: positions
SELECT a.station_id, b.station_id AS neighbour_id,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS distance_km
FROM positions a
JOIN positions b
    ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1 AND a.station_id <> b.station_id
