-- Lines exported more than once.
SELECT file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group, count(*) AS copies, count(DISTINCT source_file) AS exports FROM billing_lines GROUP BY ALL HAVING count(*) > 1
