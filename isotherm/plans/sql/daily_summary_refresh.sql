-- uses: readings, decoded
WITH together AS (
    SELECT station_id, "timestamp", max(temperature) AS temperature, bool_and(sent) AS is_new
    FROM (
        SELECT station_id, "timestamp", temperature, false AS sent FROM readings
        UNION ALL
        SELECT station_id, "timestamp", temperature, true FROM decoded
    )
    WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature BETWEEN -50 AND 60
      AND NOT isnan(temperature)
    GROUP BY ALL
)
SELECT station_id, CAST("timestamp" + INTERVAL 8 HOUR AS DATE) AS local_day,
       count(*) AS readings, count(*) FILTER (is_new) AS new_readings,
       min(temperature) AS min_temperature, avg(temperature) AS mean_temperature,
       max(temperature) AS max_temperature
FROM together
GROUP BY ALL
