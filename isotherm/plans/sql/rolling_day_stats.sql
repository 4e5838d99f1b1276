-- uses: readings
SELECT station_id, "timestamp", temperature,
       count(*) OVER last_day AS readings_24h, min(temperature) OVER last_day AS min_24h,
       avg(temperature) OVER last_day AS mean_24h, max(temperature) OVER last_day AS max_24h
FROM readings
WINDOW last_day AS (
    PARTITION BY station_id ORDER BY epoch_us("timestamp")
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
