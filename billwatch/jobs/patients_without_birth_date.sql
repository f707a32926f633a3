-- Billed patients without a usable birth date.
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
SELECT file_no, count(*) FILTER (WHERE item IS DISTINCT FROM '10990') AS service_lines, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM typed t WHERE file_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM births b WHERE b.file_no = t.file_no AND b.birth_date IS NOT NULL) GROUP BY file_no
