-- Eligible patient-days without an incentive 14 days after their first export.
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
    SELECT DISTINCT file_no, CAST(try_strptime(birth_date, '%d/%m/%Y') AS DATE) AS birth_date FROM attendance
),
days AS (
    SELECT file_no, txn_date,
           min(exported_at) FILTER (WHERE item IS DISTINCT FROM '10990') AS opened_at,
           min(exported_at) FILTER (WHERE item = '10990') AS billed_at
    FROM typed t
    WHERE EXISTS (SELECT 1 FROM births b WHERE b.file_no = t.file_no
        AND ((t.txn_date - b.birth_date) / 365.2425 > 65 OR (t.txn_date - b.birth_date) / 365.2425 < 16))
    GROUP BY ALL
)
SELECT file_no, txn_date, opened_at, opened_at + INTERVAL 14 DAYS AS due_at FROM days
WHERE opened_at + INTERVAL 14 DAYS < (SELECT max(exported_at) FROM billing_lines)
  AND (billed_at IS NULL OR billed_at > opened_at + INTERVAL 14 DAYS)
