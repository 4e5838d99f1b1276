-- uses: neighbour_hours
SELECT station_id AS station_a, neighbour_id AS station_b, distance_km, count(*) AS shared_hours,
       CASE WHEN max(own) - min(own) >= 1e-6 AND max(other) - min(other) >= 1e-6
            THEN corr(own, other) END AS correlation
FROM neighbour_hours
WHERE station_id < neighbour_id
GROUP BY ALL
HAVING count(*) >= 24
