-- Invoice texts converting to -1.
SELECT invoice_no AS invoice_text, count(*) AS lines, count(DISTINCT file_no) AS patients,
  count(*) FILTER (WHERE item IS DISTINCT FROM '10990') AS service_lines, count(*) FILTER (WHERE item = '10990') AS incentive_lines
FROM billing_lines WHERE coalesce(CAST(trunc(try_cast(trim(invoice_no, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) = -1 GROUP BY invoice_no
