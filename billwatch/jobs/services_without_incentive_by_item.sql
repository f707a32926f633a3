-- Per item share of lines without an incentive.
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
services AS (SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM typed WHERE item IS DISTINCT FROM '10990'),
incentives AS (SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM typed WHERE item = '10990')
SELECT item, count(*) AS service_lines,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM incentives i WHERE i.invoice_no = s.invoice_no)) AS without_incentive,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM incentives i WHERE i.invoice_no = s.invoice_no)) / count(*) AS share
FROM services s GROUP BY item
