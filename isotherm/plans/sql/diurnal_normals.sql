-- uses: hourly_means
SELECT station_id, local_hour, count(*) AS days, avg(mean) AS mean_temperature,
       quantile_cont(mean, 0.1) AS p10, quantile_cont(mean, 0.5) AS p50,
       quantile_cont(mean, 0.9) AS p90
FROM hourly_means
GROUP BY ALL
