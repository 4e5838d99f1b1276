WITH deliveries AS (
    SELECT CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_day, count(*) AS row_count
    FROM topic_messages GROUP BY ALL
    UNION ALL
    SELECT NULL, 0
)
SELECT CAST(row_number() OVER arrival - 1 AS INTEGER) AS batch_no, sent_day, row_count,
       row_count > 0 AS written, CAST(sum(row_count) OVER arrival AS BIGINT) AS table_rows
FROM deliveries
WINDOW arrival AS (ORDER BY sent_day NULLS LAST)
