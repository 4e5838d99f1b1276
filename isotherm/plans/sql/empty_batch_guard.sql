-- uses: batch_ledger
SELECT written, count(*) AS batches, CAST(sum(row_count) AS BIGINT) AS row_count
FROM batch_ledger
GROUP BY written
