-- uses: decoded
WITH suspects AS (
    SELECT *, "timestamp" - INTERVAL 8 HOUR AS rezoned,
           CAST(sent_at AS DATE) + CAST("timestamp" AS TIME) AS same_day
    FROM decoded
    WHERE "timestamp" NOT BETWEEN sent_at - INTERVAL 30 DAY AND sent_at
), moved AS (
    SELECT *,
           CASE WHEN same_day > sent_at THEN same_day - INTERVAL 1 DAY ELSE same_day END AS redated
    FROM suspects
)
SELECT partition_id, msg_offset, station_id, "timestamp",
       CASE WHEN rezoned BETWEEN sent_at - INTERVAL 2 HOUR AND sent_at THEN 'zone'
            WHEN redated >= sent_at - INTERVAL 2 HOUR THEN 'date'
            ELSE 'unexplained'
       END AS cause,
       CASE cause WHEN 'zone' THEN rezoned WHEN 'date' THEN redated END AS corrected
FROM moved
