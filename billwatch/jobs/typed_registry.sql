-- Card-report rows with numeric file and card numbers.
SELECT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS file_no, surname, given_name, coalesce(CAST(trunc(try_cast(trim(health_care_card, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS card_no, age, source_file, exported_at FROM registry
