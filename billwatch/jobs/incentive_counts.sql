-- Incentive lines with patient-day counts.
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
incentives AS (SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group FROM typed WHERE item = '10990'),
ic AS (
    SELECT *, CASE WHEN file_no IS NOT NULL AND txn_date IS NOT NULL
                   THEN count(*) OVER (PARTITION BY file_no, txn_date) END AS num_billings
    FROM incentives
)
SELECT * FROM ic
