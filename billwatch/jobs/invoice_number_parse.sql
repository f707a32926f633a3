-- Invoice text conversions.
SELECT invoice_no AS invoice_text, coalesce(CAST(trunc(try_cast(trim(invoice_no, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS invoice_no, count(*) AS lines FROM billing_lines GROUP BY invoice_no
