-- Entries answered 'Y' for which no standing incentive line exists.
WITH typed AS (
    SELECT file_no, patient,
           coalesce(CAST(trunc(try_cast(trim(invoice_no, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS invoice_no,
           item,
           CAST(strptime(txn_date, '%d/%m/%Y') AS DATE) AS txn_date,
           CAST(strptime(service_date, '%d/%m/%Y') AS DATE) AS service_date,
           payer_type, doc, staff, txn_type, txn_status,
           try_cast(trim(amount, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(12,2)) AS amount,
           fee_type, analysis_group, source_file, exported_at
    FROM billing_lines
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_no, invoice_no, item, abs(amount), sign(amount) ORDER BY txn_date NULLS LAST, service_date NULLS LAST, file_no NULLS LAST, patient NULLS LAST, invoice_no NULLS LAST, item NULLS LAST, payer_type NULLS LAST, doc NULLS LAST, staff NULLS LAST, txn_type NULLS LAST, txn_status NULLS LAST, amount NULLS LAST, fee_type NULLS LAST, analysis_group NULLS LAST) AS rn,
    least(count(*) FILTER (WHERE amount > 0) OVER (PARTITION BY file_no, invoice_no, item, abs(amount)),
          count(*) FILTER (WHERE amount < 0) OVER (PARTITION BY file_no, invoice_no, item, abs(amount))) AS k
  FROM (SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM typed)),
net AS (SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM ranked WHERE amount IS NULL OR amount = 0 OR rn > k),
billed AS (SELECT * FROM net WHERE item = '10990' AND amount > 0),
claimed AS (
    SELECT entry_id, file_no,
           coalesce(CAST(trunc(try_cast(trim(invoice_no) AS DECIMAL(38,18))) AS BIGINT), -1) AS invoice_no,
           item, CAST(strptime(service_date, '%d/%m/%Y') AS DATE) AS service_date, processed_by, notes
    FROM review_entries WHERE upper(trim(billed_10990)) = 'Y'
)
SELECT * FROM claimed c
WHERE NOT EXISTS (SELECT 1 FROM billed b WHERE b.invoice_no = c.invoice_no AND c.invoice_no <> -1)
  AND NOT EXISTS (SELECT 1 FROM billed b WHERE b.file_no = c.file_no AND b.txn_date = c.service_date)
