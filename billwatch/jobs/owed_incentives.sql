-- Services minus incentives per eligible patient-day, re-exports and reversals undone.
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
once AS (
    SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM (
        SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group, max(n) AS copies FROM (
            SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group, source_file, count(*) AS n FROM typed GROUP BY ALL)
        GROUP BY file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group), range(copies)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_no, invoice_no, item, abs(amount), sign(amount) ORDER BY txn_date NULLS LAST, service_date NULLS LAST, file_no NULLS LAST, patient NULLS LAST, invoice_no NULLS LAST, item NULLS LAST, payer_type NULLS LAST, doc NULLS LAST, staff NULLS LAST, txn_type NULLS LAST, txn_status NULLS LAST, amount NULLS LAST, fee_type NULLS LAST, analysis_group NULLS LAST) AS rn,
    least(count(*) FILTER (WHERE amount > 0) OVER (PARTITION BY file_no, invoice_no, item, abs(amount)),
          count(*) FILTER (WHERE amount < 0) OVER (PARTITION BY file_no, invoice_no, item, abs(amount))) AS k
  FROM (SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM once)),
net AS (SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM ranked WHERE amount IS NULL OR amount = 0 OR rn > k),
days AS (
    SELECT file_no, txn_date,
           count(*) FILTER (WHERE item IS DISTINCT FROM '10990'
               AND NOT coalesce(item IN (SELECT code FROM exclusion_codes WHERE list_name = 'item'), false)
               AND NOT coalesce(fee_type IN (SELECT code FROM exclusion_codes WHERE list_name = 'fee_type'), false)) AS services,
           count(*) FILTER (WHERE item = '10990') AS incentives
    FROM net WHERE file_no IS NOT NULL AND coalesce(amount, 0) >= 0
    GROUP BY ALL
),
births AS (
    SELECT DISTINCT file_no, CAST(try_strptime(birth_date, '%d/%m/%Y') AS DATE) AS birth_date FROM attendance
)
SELECT file_no, txn_date, services, incentives, services - incentives AS owed FROM days d
WHERE services > incentives AND EXISTS (
    SELECT 1 FROM births b WHERE b.file_no = d.file_no
    AND ((d.txn_date - b.birth_date) / 365.2425 < 16 OR (d.txn_date - b.birth_date) / 365.2425 > 65))
