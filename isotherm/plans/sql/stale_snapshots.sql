-- uses: polls, first_item
WITH dated AS (
    SELECT feed_id, polled_at,
           CASE WHEN regexp_matches("timestamp", 'T.*[Z+-]')
                    THEN make_timestamp(epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ)))
                WHEN contains("timestamp", 'T') THEN TRY_CAST("timestamp" AS TIMESTAMP)
           END AS instant
    FROM polls JOIN first_item USING (poll_id)
)
SELECT feed_id, instant AS "timestamp", count(*) AS stale_polls,
       min(polled_at) AS first_polled, max(polled_at) AS last_polled,
       (epoch_us(max(polled_at)) - epoch_us(instant)) // 1000000 AS age_seconds
FROM dated
WHERE polled_at > instant + INTERVAL 10 MINUTE
GROUP BY feed_id, instant
