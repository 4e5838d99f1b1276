-- uses: timely_readings
WITH switches AS (
    SELECT station_id, "timestamp", temperature >= 32 AS opens
    FROM timely_readings
    WHERE temperature >= 32 OR temperature <= 30
    QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY station_id ORDER BY "timestamp")
), alerts AS (
    SELECT station_id, "timestamp" AS opened_at,
           lead("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS closed_at
    FROM switches
    QUALIFY opens
)
SELECT station_id, opened_at, closed_at, count(*) AS readings, max(temperature) AS peak_temperature
FROM alerts JOIN timely_readings USING (station_id)
WHERE "timestamp" >= opened_at AND ("timestamp" < closed_at OR closed_at IS NULL)
GROUP BY ALL
