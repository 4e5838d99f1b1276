-- uses: decoded
SELECT * EXCLUDE (sent_at) FROM decoded
