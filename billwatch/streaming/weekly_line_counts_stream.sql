-- Weekly on-time service and incentive lines and late rows, by billing week.
WITH rows AS (
    SELECT CAST(strptime(txn_date, '%d/%m/%Y') AS DATE) AS txn, item,
           CAST(exported_at AS DATE) AS export_day
    FROM billing_lines
)
SELECT CAST(date_trunc('week', txn) AS DATE) AS week,
       count(*) FILTER (WHERE export_day - txn <= 28 AND item IS DISTINCT FROM '10990') AS service_lines,
       count(*) FILTER (WHERE export_day - txn <= 28 AND item = '10990') AS incentive_lines,
       count(*) FILTER (WHERE export_day - txn > 28) AS late_rows
FROM rows
GROUP BY 1
