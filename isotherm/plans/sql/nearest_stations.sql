-- uses: station_distances
SELECT station_id,
       CAST(row_number() OVER (
           PARTITION BY station_id ORDER BY round(distance_km, 6), neighbour_id
       ) AS INTEGER) AS place,
       neighbour_id, distance_km
FROM station_distances
WHERE distance_km <= 25
QUALIFY place <= 5
