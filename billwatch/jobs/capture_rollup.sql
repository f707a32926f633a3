-- Totals per site, doctor, item and month with all subtotals.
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
lines AS (
    SELECT split_part(source_file, '/', 1) AS site, doc, item, CAST(date_trunc('month', txn_date) AS DATE) AS month, amount,
           CAST(item IS NOT DISTINCT FROM '10990' AS INTEGER) AS incentive
    FROM typed
)
SELECT 4 AS level, site, doc, item, month, count(*) AS lines, sum(incentive) AS incentive_lines, sum(amount) AS amount FROM lines GROUP BY site, doc, item, month
UNION ALL SELECT 3, site, doc, item, NULL, count(*), sum(incentive), sum(amount) FROM lines GROUP BY site, doc, item
UNION ALL SELECT 2, site, doc, NULL, NULL, count(*), sum(incentive), sum(amount) FROM lines GROUP BY site, doc
UNION ALL SELECT 1, site, NULL, NULL, NULL, count(*), sum(incentive), sum(amount) FROM lines GROUP BY site
UNION ALL SELECT 0, NULL, NULL, NULL, NULL, count(*), sum(incentive), sum(amount) FROM lines
