-- uses: decoded
WITH paused AS (
    SELECT station_id, sent_at, max(sent_at) OVER () AS newest,
           sent_at > lag(sent_at) OVER (PARTITION BY station_id ORDER BY sent_at)
               + INTERVAL 90 MINUTE AS after_pause
    FROM decoded WHERE station_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY station_id ORDER BY sent_at) AS number
    FROM paused
)
SELECT station_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS messages,
       newest > max(sent_at) + INTERVAL 90 MINUTE AS ended
FROM numbered
GROUP BY station_id, number, newest
