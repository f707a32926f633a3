-- Card-report rows aged 16 to 65 with an empty card field.
SELECT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS FILE_NUMBER, age AS AGE FROM registry WHERE age BETWEEN 16 AND 65 AND coalesce(trim(health_care_card, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '', true)
