-- uses: positions, hourly_means
WITH grid_rows AS (
    SELECT *, CAST(latitude * 20 AS INTEGER) + unnest(range(-4, 5)) AS grid_y,
           if(abs(latitude) < 60, 8, 3600) AS reach
    FROM positions
), points AS (
    SELECT *, (CAST(longitude * 20 AS INTEGER) + unnest(range(-reach, reach)) + 10800) % 7200 - 3600
               AS grid_x
    FROM grid_rows WHERE abs(grid_y) <= 1799
), measured AS (
    SELECT station_id, grid_y, grid_x,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(grid_y / 20 - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(grid_y / 20))
                 * pow(sin(radians(grid_x / 20 - longitude) / 2), 2)
           ))) AS km
    FROM points
)
SELECT hour_start, CAST(grid_y AS INTEGER) AS grid_y, CAST(grid_x AS INTEGER) AS grid_x,
       count(*) AS stations,
       sum(mean / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS temperature
FROM measured JOIN hourly_means USING (station_id)
WHERE km <= 15
GROUP BY ALL
