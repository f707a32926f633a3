-- Service lines paired with the incentive lines of their invoice.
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
SELECT s.file_no, s.patient, s.invoice_no, s.item, s.txn_date, s.service_date, s.payer_type, s.doc, s.staff, s.txn_type, s.txn_status, s.amount, s.fee_type, s.analysis_group, CASE WHEN i.invoice_no IS NULL THEN 'No 10990' ELSE '10990 Billed' END AS match_status
FROM services s LEFT JOIN incentives i ON s.invoice_no = i.invoice_no
