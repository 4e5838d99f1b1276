-- uses: current_readings, decoded
SELECT poll_id, pos, r.station_id, instant AS "timestamp",
       count(sent_at) AS matches, min(sent_at) AS first_sent
FROM current_readings r
LEFT JOIN decoded m
    ON m.station_id = r.station_id AND m."timestamp" = instant
   AND sent_at BETWEEN polled_at AND polled_at + INTERVAL 60 SECOND
WHERE published AND r.station_id IS NOT NULL AND instant IS NOT NULL
GROUP BY poll_id, pos, r.station_id, instant
