-- Per export file lateness.
SELECT source_file, count(*) AS line_count, min(exported_at) AS first_exported_at, min(CAST(try_strptime(txn_date, '%d/%m/%Y') AS DATE)) AS min_txn_date, max(CAST(try_strptime(txn_date, '%d/%m/%Y') AS DATE)) AS max_txn_date,
  count(*) FILTER (WHERE CAST(exported_at AS DATE) - CAST(try_strptime(txn_date, '%d/%m/%Y') AS DATE) > 14) AS late_rows FROM billing_lines GROUP BY source_file
