-- The stored rows, with times in UTC and their local day.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp"),
       CAST(make_timestamp(epoch_us("timestamp")) + INTERVAL 8 HOUR AS DATE) AS local_day
FROM stored_readings
