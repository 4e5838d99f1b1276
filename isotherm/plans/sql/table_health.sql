-- uses: stored
WITH marked AS (
    SELECT *,
           list_sum(CAST([station_id IS NULL, name IS NULL, latitude IS NULL, longitude IS NULL,
                          temperature IS NULL, "timestamp" IS NULL] AS INTEGER[])) AS holes,
           station_id IS NOT NULL AND "timestamp" IS NOT NULL AS keyed,
           count(DISTINCT temperature) FILTER (temperature BETWEEN -50 AND 60)
               OVER (PARTITION BY station_id, "timestamp") > 1 AS conflicting
    FROM stored
)
SELECT local_day, count(*) AS stored_rows,
       count(*) FILTER (holes = 6) AS junk_rows,
       count(*) FILTER (holes BETWEEN 1 AND 5) AS incomplete_rows,
       count(*) FILTER (isnan(temperature) OR temperature NOT BETWEEN -50 AND 60)
           AS implausible_rows,
       count(DISTINCT (station_id, "timestamp")) FILTER (keyed) AS distinct_keys,
       count(*) FILTER (keyed) - distinct_keys AS repeated_rows,
       count(DISTINCT (station_id, "timestamp")) FILTER (keyed AND conflicting) AS conflicting_keys
FROM marked
GROUP BY local_day
