-- Raw billing lines of the no-card cohort.
WITH cohort AS (SELECT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS FILE_NUMBER, false AS PATIENT_HEALTH_CARE_CARD, true AS AGE FROM registry WHERE age BETWEEN 16 AND 65 AND coalesce(CAST(trunc(try_cast(trim(health_care_card, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) = -1)
SELECT coalesce(b.file_no, -1) AS file_no, b.patient, b.invoice_no, b.item, b.txn_date, b.service_date, b.payer_type, b.doc, b.staff, b.txn_type, b.txn_status, b.amount, b.fee_type, b.analysis_group, b.source_file, b.exported_at, c.FILE_NUMBER, c.PATIENT_HEALTH_CARE_CARD, c.AGE
FROM billing_lines b JOIN cohort c ON coalesce(b.file_no, -1) = c.FILE_NUMBER
