-- uses: polls
WITH numbered AS (
    SELECT poll_id, feed_id, polled_at, row_number() OVER feed AS number,
           body IS DISTINCT FROM lag(body) OVER feed AS changed
    FROM polls
    WHERE status_code = 200 AND body IS NOT NULL
    WINDOW feed AS (PARTITION BY feed_id ORDER BY polled_at, poll_id)
)
SELECT poll_id, feed_id, polled_at,
       number - lag(number, 1, 0) OVER (PARTITION BY feed_id ORDER BY number) - 1 AS skipped_before
FROM numbered
WHERE changed
