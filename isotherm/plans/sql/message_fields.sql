-- The last value of each top-level key of the messages that are JSON objects.
WITH texts AS (
    SELECT partition_id, msg_offset,
           -- Bad bytes decode as question marks, so real ones are first written as escapes.
           coalesce(try(decode(value)), replace(
               decode(CAST(replace(CAST(value AS VARCHAR), '?', '\x5Cu003F') AS BLOB), 'replace'),
               '?', chr(65533)
           )) AS text
    FROM topic_messages
), objects AS (
    SELECT partition_id, msg_offset,
           CASE WHEN json_valid(text) THEN
               CASE WHEN json_type(text) = 'OBJECT' THEN text END
           END AS doc
    FROM texts
)
SELECT partition_id, msg_offset, field.key, field.type, field.value ->> '$' AS text
FROM objects, json_each(doc) AS field
QUALIFY row_number() OVER (
    PARTITION BY partition_id, msg_offset, field.key ORDER BY field.id DESC
) = 1
