-- Per site quality counts.
WITH s AS (SELECT split_part(source_file, '/', 1) AS site, * FROM billing_lines),
 rep AS (SELECT site, sum(c - 1) AS repeated_rows FROM (SELECT site, count(*) AS c FROM s GROUP BY site, file_no, patient, invoice_no, item, txn_date, service_date, payer_type, doc, staff, txn_type, txn_status, amount, fee_type, analysis_group, source_file, exported_at) GROUP BY site)
SELECT s.site, count(*) AS lines, count(DISTINCT file_no) AS patients, count(*) FILTER (WHERE try_cast(trim(invoice_no, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18)) IS NULL) AS bad_invoices,
  count(*) FILTER (WHERE item IS NULL) AS null_items, CAST(any_value(rep.repeated_rows) AS BIGINT) AS repeated_rows,
  count(*) FILTER (WHERE CAST(exported_at AS DATE) - CAST(try_strptime(txn_date, '%d/%m/%Y') AS DATE) > 28) AS late_rows
FROM s JOIN rep ON s.site = rep.site GROUP BY s.site
