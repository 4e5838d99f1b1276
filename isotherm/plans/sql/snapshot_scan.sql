-- uses: bodies
SELECT poll_id,
       CASE WHEN json_type(doc, '$.metadata.stations') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.metadata.stations') AS INTEGER) END AS stations,
       CASE WHEN json_type(doc, '$.items') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.items') AS INTEGER) END AS items,
       CASE WHEN json_type(doc, '$.items[0].readings') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.items[0].readings') AS INTEGER) END AS readings
FROM bodies
WHERE doc IS NOT NULL
