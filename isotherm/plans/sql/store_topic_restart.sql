-- uses: decoded
SELECT * EXCLUDE (partition_id, msg_offset, sent_at),
       if(sent_at < TIMESTAMP '2025-03-22', 1, 2) AS stored_in_run
FROM decoded
