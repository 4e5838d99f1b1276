-- uses: bodies
SELECT poll_id, feed_id, polled_at FROM bodies WHERE doc IS NOT NULL
