-- uses: bodies, response_triage
SELECT poll_id, doc ->> '$.items[0].timestamp' AS "timestamp", readings,
       CAST(json_array_length(doc, '$.items') - 1 AS INTEGER) AS ignored_items
FROM bodies JOIN response_triage USING (poll_id)
WHERE verdict = 'accepted'
