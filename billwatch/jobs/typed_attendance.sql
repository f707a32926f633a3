-- Attendance with parsed dates.
SELECT file_no, birth_date AS birth_date_text, CAST(try_strptime(birth_date, '%d/%m/%Y') AS DATE) AS birth_date, CAST(try_strptime(attend_date, '%d/%m/%Y') AS DATE) AS attend_date, doc, appt_status, source_file, exported_at FROM attendance
