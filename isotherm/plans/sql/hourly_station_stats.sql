-- uses: readings
SELECT station_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS readings,
       min(temperature) AS min_temperature, avg(temperature) AS mean_temperature,
       max(temperature) AS max_temperature,
       arg_min(temperature, "timestamp") AS first_temperature,
       arg_max(temperature, "timestamp") AS last_temperature
FROM readings
GROUP BY ALL
