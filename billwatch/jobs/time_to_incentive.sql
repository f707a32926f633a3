-- Share of services billed within so many days, open cases counted while observed.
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
cases AS (
    SELECT file_no, service_date, min(CAST(exported_at AS DATE)) FILTER (WHERE item = '10990') AS billed_on
    FROM typed WHERE file_no IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (WHERE item IS DISTINCT FROM '10990') > 0
),
lengths AS (
    SELECT greatest(0, coalesce(billed_on, (SELECT max(CAST(exported_at AS DATE)) FROM billing_lines)) - service_date) AS days,
           billed_on IS NOT NULL AS is_billed
    FROM cases c
    WHERE EXISTS (SELECT 1 FROM births b WHERE b.file_no = c.file_no
        AND ((c.service_date - b.birth_date) / 365.2425 > 65 OR (c.service_date - b.birth_date) / 365.2425 < 16))
),
steps AS (
    SELECT days, (SELECT count(*) FROM lengths o WHERE o.days >= l.days) AS at_risk, count(*) AS billed
    FROM lengths l WHERE is_billed GROUP BY days
)
SELECT CAST(days AS INTEGER) AS days, at_risk, billed,
       1 - (SELECT product(1 - e.billed / e.at_risk) FROM steps e WHERE e.days <= s.days) AS billed_share
FROM steps s
