-- uses: decoded
SELECT date_trunc('hour', sent_at) AS sent_hour,
       CASE WHEN "timestamp" IS NULL THEN 'undated'
            WHEN "timestamp" > sent_at THEN 'future'
            WHEN sent_at > "timestamp" + INTERVAL 2 HOUR THEN 'late'
            ELSE 'timely'
       END AS route,
       count(*) AS messages, min("timestamp") AS oldest, max("timestamp") AS newest
FROM decoded
GROUP BY ALL
