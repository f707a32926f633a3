-- Current no-card patients aged 16 to 65.
WITH snap AS (
  SELECT file_no, surname, given_name, health_care_card, age, source_file, exported_at FROM (
    SELECT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS file_no, *, row_number() OVER (PARTITION BY coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1)
      ORDER BY exported_at DESC, source_file DESC NULLS LAST, health_care_card DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM registry) WHERE rn = 1 AND file_no <> -1)
SELECT file_no, age FROM snap WHERE age BETWEEN 16 AND 65 AND coalesce(CAST(trunc(try_cast(trim(health_care_card, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) = -1
