-- Patients with several birth date texts.
SELECT file_no, count(*) AS texts, count(DISTINCT d) AS dates, count(*) FILTER (WHERE d IS NULL) AS invalid_texts
FROM (SELECT DISTINCT file_no, birth_date, CAST(try_strptime(birth_date, '%d/%m/%Y') AS DATE) AS d FROM attendance WHERE file_no IS NOT NULL AND birth_date IS NOT NULL)
GROUP BY file_no HAVING count(*) > 1
