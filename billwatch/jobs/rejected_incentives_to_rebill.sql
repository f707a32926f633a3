-- Incentives never paid whose rows of the latest export day are all rejected.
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
billed AS (
    SELECT file_no, service_date, amount, CAST(exported_at AS DATE) AS day, upper(trim(coalesce(txn_status, ''))) AS status,
           max(CAST(exported_at AS DATE)) OVER (PARTITION BY file_no, service_date) AS last_exported
    FROM typed WHERE item = '10990' AND amount > 0 AND file_no IS NOT NULL AND service_date IS NOT NULL
)
SELECT file_no, service_date, last_exported, max(amount) FILTER (WHERE day = last_exported) AS amount
FROM billed GROUP BY ALL
HAVING count(*) FILTER (WHERE status = 'PAID' OR (day = last_exported AND status <> 'REJECTED')) = 0
