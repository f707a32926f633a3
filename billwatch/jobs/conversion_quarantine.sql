-- Billing lines set aside once per value that fails conversion, with the failed column.
WITH checked AS (
    SELECT *,
           try_cast(trim(invoice_no, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18)) AS inv,
           try_strptime(service_date, '%d/%m/%Y') AS svc,
           try_cast(trim(amount, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(12,2)) AS amt
    FROM billing_lines
),
failures AS (
    SELECT 'file_no' AS reason, * FROM checked WHERE file_no IS NULL
    UNION ALL SELECT 'invoice_no', * FROM checked WHERE inv IS NULL
    UNION ALL SELECT 'item', * FROM checked WHERE item IS NULL
    UNION ALL SELECT 'service_date', * FROM checked WHERE svc IS NULL
    UNION ALL SELECT 'amount', * FROM checked WHERE amt IS NULL
)
SELECT reason, file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff,
       txn_type, txn_status, amount, fee_type, analysis_group, source_file, exported_at
FROM failures
