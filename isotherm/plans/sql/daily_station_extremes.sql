-- uses: readings
WITH days AS (
    SELECT station_id, local_day,
           min(temperature) AS min_temperature,
           first("timestamp" ORDER BY temperature, "timestamp") AS min_at,
           max(temperature) AS max_temperature,
           first("timestamp" ORDER BY temperature DESC, "timestamp") AS max_at,
           CAST(count(DISTINCT hour("timestamp")) AS INTEGER) AS hours_covered
    FROM readings GROUP BY ALL
)
SELECT *, max(max_temperature) OVER earlier AS previous_record,
       coalesce(max_temperature > max(max_temperature) OVER earlier, false) AS new_record
FROM days
WINDOW earlier AS (
    PARTITION BY station_id ORDER BY local_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
