-- uses: batch_ledger
SELECT batch_no, row_count FROM batch_ledger
