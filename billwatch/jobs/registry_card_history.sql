-- Periods in which each patient's card value held, from successive card-report exports.
WITH keyed AS (
    SELECT coalesce(CAST(trunc(try_cast(trim(file_number, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,18))) AS BIGINT), -1) AS file_no,
           health_care_card, source_file, exported_at
    FROM registry
),
ordered AS (
    SELECT *, row_number() OVER w AS pos,
           CASE WHEN row_number() OVER w = 1 THEN 1
                WHEN lag(health_care_card) OVER w IS NOT DISTINCT FROM health_care_card THEN 0
                ELSE 1 END AS starts
    FROM keyed WHERE file_no <> -1
    WINDOW w AS (PARTITION BY file_no ORDER BY exported_at NULLS FIRST, source_file NULLS FIRST, health_care_card NULLS FIRST)
),
starts AS (
    SELECT file_no, health_care_card, exported_at AS valid_from, pos FROM ordered WHERE starts = 1
)
SELECT file_no, health_care_card, valid_from,
       lead(valid_from) OVER (PARTITION BY file_no ORDER BY pos) AS valid_to,
       lead(valid_from) OVER (PARTITION BY file_no ORDER BY pos) IS NULL AND
       lead(pos) OVER (PARTITION BY file_no ORDER BY pos) IS NULL AS is_current
FROM starts
