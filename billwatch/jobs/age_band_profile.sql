-- Patient-days per month and age band.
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
)
SELECT date_trunc('month', txn_date)::DATE AS month, band, count(*) AS patient_days FROM (
  SELECT d.file_no, d.txn_date,
    CASE WHEN count(b.birth_date) = 0 THEN 'unknown'
         WHEN min(bd) = max(bd) THEN min(bd) ELSE 'conflict' END AS band
  FROM (SELECT DISTINCT file_no, txn_date FROM typed WHERE file_no IS NOT NULL AND item IS DISTINCT FROM '10990') d
  LEFT JOIN (SELECT * FROM births WHERE birth_date IS NOT NULL) b ON d.file_no = b.file_no
  LEFT JOIN LATERAL (SELECT CASE WHEN (d.txn_date - b.birth_date) / 365.2425 < 16 THEN 'under_16'
                                 WHEN (d.txn_date - b.birth_date) / 365.2425 <= 65 THEN '16_to_65'
                                 WHEN b.birth_date IS NOT NULL THEN 'over_65' END AS bd) ON true
  GROUP BY d.file_no, d.txn_date) GROUP BY 1, 2
