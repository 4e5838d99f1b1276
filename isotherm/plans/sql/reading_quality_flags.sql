-- uses: stored
WITH numbers AS (
    SELECT station_id, "timestamp", max(temperature) AS temperature
    FROM stored
    WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan(temperature)
    GROUP BY ALL
), compared AS (
    SELECT *,
           round(temperature - lag(temperature) OVER series, 6) AS over_previous,
           round(temperature - lead(temperature) OVER series, 6) AS over_next,
           lag("timestamp") OVER series >= "timestamp" - INTERVAL 2 HOUR
               AND lead("timestamp") OVER series <= "timestamp" + INTERVAL 2 HOUR AS flanked,
           row_number() OVER series - row_number() OVER (
               PARTITION BY station_id, temperature ORDER BY "timestamp"
           ) AS run
    FROM numbers
    WHERE temperature BETWEEN -50 AND 60
    WINDOW series AS (PARTITION BY station_id ORDER BY "timestamp")
)
SELECT station_id, "timestamp", temperature,
       CASE WHEN flanked AND over_previous > 5 AND over_next > 5 THEN 'spike'
            WHEN flanked AND over_previous < -5 AND over_next < -5 THEN 'spike'
            WHEN count(*) OVER same >= 4
                 AND max("timestamp") OVER same >= min("timestamp") OVER same + INTERVAL 4 HOUR
                THEN 'stuck'
            ELSE 'ok'
       END AS flag
FROM compared
WINDOW same AS (PARTITION BY station_id, temperature, run)
UNION ALL
SELECT *, 'range' FROM numbers WHERE temperature NOT BETWEEN -50 AND 60
