-- Lines per patient and raw billing date text.
SELECT file_no, txn_date, count(*) AS lines FROM billing_lines WHERE file_no IS NOT NULL GROUP BY file_no, txn_date
