-- uses: decoded
SELECT * EXCLUDE (partition_id, msg_offset, sent_at) FROM decoded
