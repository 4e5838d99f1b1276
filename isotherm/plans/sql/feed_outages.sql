-- uses: polls, response_triage
WITH marked AS (
    SELECT poll_id, feed_id, polled_at, verdict,
           count(*) FILTER (verdict = 'accepted')
               OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id) AS stretch,
           min(polled_at) FILTER (verdict = 'accepted')
               OVER (PARTITION BY feed_id ORDER BY polled_at DESC, poll_id DESC) AS recovered_at
    FROM polls JOIN response_triage USING (poll_id)
)
SELECT feed_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
       min(polled_at) AS started_at, first(verdict ORDER BY polled_at, poll_id) AS first_verdict,
       count(*) AS bad_polls, recovered_at
FROM marked
WHERE verdict <> 'accepted'
GROUP BY feed_id, stretch, recovered_at
