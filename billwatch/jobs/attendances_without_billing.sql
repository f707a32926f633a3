-- Attended appointments without billing.
SELECT file_no, attend_date, count(*) AS attendance_rows FROM (
  SELECT file_no, CAST(try_strptime(attend_date, '%d/%m/%Y') AS DATE) AS attend_date FROM attendance
  WHERE lower(trim(appt_status)) = 'attended' AND file_no IS NOT NULL) a
WHERE NOT EXISTS (SELECT 1 FROM billing_lines b WHERE b.file_no = a.file_no AND CAST(try_strptime(b.service_date, '%d/%m/%Y') AS DATE) = a.attend_date)
GROUP BY file_no, attend_date
