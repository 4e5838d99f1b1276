WITH ordered AS (
    SELECT partition_id, msg_offset,
           coalesce(msg_offset - lag(msg_offset) OVER log - 1, 0) AS absent,
           sent_at < max(sent_at) OVER log AS overtaken
    FROM topic_messages
    WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
)
SELECT partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (absent > 0) AS gaps, CAST(sum(absent) AS BIGINT) AS missing_offsets,
       max(absent) AS longest_gap, count(*) FILTER (overtaken) AS out_of_order
FROM ordered
GROUP BY ALL
