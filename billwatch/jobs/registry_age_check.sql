-- Registry ages disagreeing with attendance birth dates.
WITH births AS (
    SELECT file_no, birth_date_text, CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) AS birth_date
    FROM (SELECT DISTINCT file_no, birth_date AS birth_date_text FROM attendance)
)
SELECT * FROM (
  SELECT r.file_no, r.age, b.birth_date, CAST(floor((CAST(r.exported_at AS DATE) - b.birth_date) / 365.2425) AS INTEGER) AS computed_age, r.exported_at
  FROM (SELECT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS file_no, age, exported_at FROM registry) r
  JOIN births b ON r.file_no = b.file_no
  WHERE r.file_no <> -1 AND r.age IS NOT NULL AND b.birth_date IS NOT NULL
) WHERE computed_age <> floor(age)
