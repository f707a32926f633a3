-- Service lines of card holders aged 16 to 65.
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
incentives AS (SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM typed WHERE item = '10990'),
births AS (
    SELECT file_no, birth_date_text, CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) AS birth_date
    FROM (SELECT DISTINCT file_no, birth_date AS birth_date_text FROM attendance)
),
holders AS (SELECT DISTINCT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS file_no FROM registry WHERE coalesce(CAST(trunc(try_cast(trim(health_care_card, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) <> -1)
SELECT * EXCLUDE (hit), hit IS NOT NULL AS has_incentive FROM (
  SELECT s.file_no, s.patient, s.invoice_no, s.item, s.txn_date, s.service_date, s.payer_type, s.doc, s.staff, s.txn_type, s.txn_status, s.amount, s.fee_type, s.analysis_group, b.birth_date, (s.txn_date - b.birth_date) / 365.2425 AS age_years,
         (SELECT true FROM incentives i WHERE i.invoice_no = s.invoice_no LIMIT 1) AS hit
  FROM services s LEFT JOIN births b ON s.file_no IS NOT DISTINCT FROM b.file_no
) WHERE age_years BETWEEN 16 AND 65 AND file_no IN (SELECT file_no FROM holders)
