-- Distinct birth date texts per patient, parsed leniently.
WITH births AS (
    SELECT file_no, birth_date_text, CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) AS birth_date
    FROM (SELECT DISTINCT file_no, birth_date AS birth_date_text FROM attendance)
)
SELECT * FROM births
