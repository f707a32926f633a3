-- The worklist of possibly missed incentive billings.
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
swi AS (SELECT * FROM services s WHERE NOT EXISTS (SELECT 1 FROM incentives i WHERE i.invoice_no = s.invoice_no)),
births AS (
    SELECT file_no, birth_date_text, CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) AS birth_date
    FROM (SELECT DISTINCT file_no, birth_date AS birth_date_text FROM attendance)
),
matched AS (
    SELECT s.file_no, s.patient, s.invoice_no, s.item, s.txn_date, s.service_date, s.payer_type, s.doc, s.staff, s.txn_type, s.txn_status, s.amount, s.fee_type, s.analysis_group, b.birth_date, (s.txn_date - b.birth_date) / 365.2425 AS age_years
    FROM swi s LEFT JOIN births b ON s.file_no IS NOT DISTINCT FROM b.file_no
),
cand AS (SELECT * FROM matched WHERE age_years > 65 OR age_years < 16),
esc AS (
    SELECT file_no, patient, invoice_no, item, txn_date, birth_date,
           CASE WHEN file_no IS NOT NULL AND txn_date IS NOT NULL
                THEN count(*) OVER (PARTITION BY file_no, txn_date) END AS num_billings
    FROM (
        SELECT s.file_no, s.patient, s.invoice_no, s.item, s.txn_date, s.service_date, s.payer_type, s.doc, s.staff, s.txn_type, s.txn_status, s.amount, s.fee_type, s.analysis_group, b.birth_date, (s.service_date - b.birth_date) / 365.2425 AS age
        FROM services s LEFT JOIN births b ON s.file_no IS NOT DISTINCT FROM b.file_no
    ) WHERE age >= 66 OR age < 16
),
ic AS (
    SELECT *, CASE WHEN file_no IS NOT NULL AND txn_date IS NOT NULL
                   THEN count(*) OVER (PARTITION BY file_no, txn_date) END AS num_billings
    FROM incentives
),
dcm AS (
    SELECT * FROM esc e WHERE NOT EXISTS (
        SELECT 1 FROM ic i WHERE i.file_no IS NOT DISTINCT FROM e.file_no
          AND i.txn_date IS NOT DISTINCT FROM e.txn_date
          AND i.num_billings IS NOT DISTINCT FROM e.num_billings)
),
wl_all AS (
    SELECT d.file_no AS file, d.patient, d.invoice_no AS invoice, d.item, d.txn_date AS service_date,
           d.birth_date AS date_of_birth, c.payer_type AS account_payer_type, c.doc AS document,
           c.staff, c.txn_type AS transaction_type, c.txn_status AS transaction_status, c.amount,
           c.fee_type, c.analysis_group, CAST(NULL AS VARCHAR) AS billed_10990,
           CAST(NULL AS VARCHAR) AS processed_by, CAST(NULL AS VARCHAR) AS notes,
           c.file_no IS NOT NULL OR c.invoice_no IS NOT NULL AS matched_candidate
    FROM dcm d LEFT JOIN cand c
      ON d.file_no IS NOT DISTINCT FROM c.file_no AND d.invoice_no IS NOT DISTINCT FROM c.invoice_no
     AND d.item IS NOT DISTINCT FROM c.item AND d.txn_date IS NOT DISTINCT FROM c.service_date
),
wl AS (
    SELECT * FROM wl_all w
    WHERE NOT EXISTS (SELECT 1 FROM exclusion_codes x WHERE x.list_name = 'item' AND x.code = w.item)
      AND NOT EXISTS (SELECT 1 FROM exclusion_codes x WHERE x.list_name = 'fee_type' AND x.code = w.fee_type)
)
SELECT file, patient, invoice, item, service_date, date_of_birth, account_payer_type, document, staff, transaction_type, transaction_status, amount, fee_type, analysis_group, billed_10990, processed_by, notes FROM wl
