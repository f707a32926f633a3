-- Registry rows whose numbers do not convert.
SELECT * FROM (
  SELECT *, try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18)) IS NULL AS bad_file_number,
         coalesce(trim(health_care_card, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> '' AND try_cast(trim(health_care_card, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18)) IS NULL, false) AS bad_card
  FROM registry) WHERE bad_file_number OR bad_card
