-- uses: polls, response_triage, current_readings
SELECT CAST(polled_at AS DATE) AS run_day, feed_id, count(*) AS polls,
       count(*) FILTER (verdict IN ('network', 'http')) AS failed,
       count(*) FILTER (verdict IN ('unreadable', 'broken')) AS rejected,
       CAST(coalesce(sum(sent), 0) AS BIGINT) AS messages
FROM polls
JOIN response_triage USING (poll_id)
LEFT JOIN (
    SELECT poll_id, count(*) AS sent FROM current_readings WHERE published GROUP BY poll_id
) USING (poll_id)
GROUP BY ALL
