-- uses: reading_steps, stored
SELECT g.station_id, g."timestamp" AS gap_start, next_at AS gap_end,
       (epoch_us(next_at) - epoch_us(g."timestamp")) // 1000000 AS gap_seconds,
       count(s.id) AS unusable_rows
FROM (SELECT * FROM reading_steps WHERE next_at > "timestamp" + INTERVAL 2 HOUR) g
LEFT JOIN stored s
    ON s.station_id = g.station_id AND s."timestamp" > g."timestamp" AND s."timestamp" < next_at
GROUP BY ALL
