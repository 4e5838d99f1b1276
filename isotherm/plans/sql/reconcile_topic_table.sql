-- uses: decoded, stored
WITH sent AS (
    SELECT struct_pack(station_id, name, latitude, longitude, temperature,
                       "timestamp" := date_trunc('millisecond', "timestamp")) AS content,
           count(*) AS messages
    FROM decoded GROUP BY ALL
), kept AS (
    SELECT struct_pack(station_id, name, latitude, longitude, temperature,
                       "timestamp" := date_trunc('millisecond', "timestamp")) AS content,
           count(*) AS n
    FROM stored GROUP BY ALL
)
SELECT unnest(content), messages, coalesce(n, 0) AS stored_rows,
       CASE WHEN n IS NULL THEN 'unstored' WHEN n < messages THEN 'short'
            WHEN n = messages THEN 'equal' ELSE 'replayed' END AS status
FROM sent LEFT JOIN kept USING (content)
