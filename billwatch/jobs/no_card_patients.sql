-- Card-report rows aged 16 to 65 without a usable card number.
SELECT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS FILE_NUMBER, false AS PATIENT_HEALTH_CARE_CARD, true AS AGE FROM registry WHERE age BETWEEN 16 AND 65 AND coalesce(CAST(trunc(try_cast(trim(health_care_card, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) = -1
