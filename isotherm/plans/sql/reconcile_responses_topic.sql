-- uses: ingest_end_to_end, decoded
WITH due AS (
    SELECT station_id, "timestamp", count(*) AS n FROM ingest_end_to_end GROUP BY ALL
), sent AS (
    SELECT station_id, "timestamp", count(*) AS n FROM decoded GROUP BY ALL
), instants AS (
    SELECT station_id, "timestamp", coalesce(due.n, 0) AS n_due, coalesce(sent.n, 0) AS n_sent
    FROM due FULL JOIN sent USING (station_id, "timestamp")
    WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT station_id, date_trunc('hour', "timestamp") AS hour_start,
       CAST(sum(n_due) AS BIGINT) AS expected,
       CAST(sum(n_sent) AS BIGINT) AS delivered,
       CAST(sum(greatest(n_due - n_sent, 0)) AS BIGINT) AS missing,
       CAST(sum(greatest(n_sent - n_due, 0)) AS BIGINT) AS surplus
FROM instants
GROUP BY ALL
