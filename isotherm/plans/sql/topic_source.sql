SELECT partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM topic_messages
GROUP BY ALL
