-- Capture per doctor and month.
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
births AS (
    SELECT file_no, birth_date_text, CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) AS birth_date
    FROM (SELECT DISTINCT file_no, birth_date AS birth_date_text FROM attendance)
),
eligible AS (SELECT DISTINCT t.file_no, t.txn_date FROM typed t JOIN births b ON t.file_no = b.file_no
  WHERE t.file_no IS NOT NULL AND t.item IS DISTINCT FROM '10990' AND b.birth_date IS NOT NULL
    AND ((t.txn_date - b.birth_date) / 365.2425 > 65 OR (t.txn_date - b.birth_date) / 365.2425 < 16)),
billed AS (SELECT DISTINCT file_no, txn_date FROM typed WHERE item = '10990' AND file_no IS NOT NULL)
SELECT s.doc, date_trunc('month', s.txn_date)::DATE AS month, count(*) AS eligible_days, count(b.file_no) AS days_with_incentive,
  count(b.file_no) / count(*) AS capture_rate
FROM (SELECT DISTINCT t.file_no, t.txn_date, t.doc FROM typed t JOIN eligible e ON t.file_no = e.file_no AND t.txn_date = e.txn_date
      WHERE t.item IS DISTINCT FROM '10990') s
LEFT JOIN billed b ON s.file_no = b.file_no AND s.txn_date = b.txn_date GROUP BY 1, 2
