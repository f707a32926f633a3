-- The last card report up to each service line's billing date.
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
numbered AS (SELECT *, row_number() OVER () AS line FROM typed WHERE item IS DISTINCT FROM '10990'),
reports AS (SELECT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS file_no, health_care_card, source_file, exported_at FROM registry),
ranked AS (
    SELECT l.*, r.health_care_card, r.exported_at AS reported_at,
           row_number() OVER (PARTITION BY l.line ORDER BY r.exported_at DESC NULLS LAST, r.source_file DESC, r.health_care_card DESC NULLS LAST) AS place
    FROM numbered l LEFT JOIN reports r
      ON r.file_no = l.file_no AND r.file_no <> -1 AND CAST(r.exported_at AS DATE) <= l.txn_date
)
SELECT file_no, invoice_no, item, txn_date, doc, amount, health_care_card, reported_at FROM ranked WHERE place = 1
