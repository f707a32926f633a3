-- The ten most billed service items.
SELECT CAST(row_number() OVER (ORDER BY lines DESC, item) AS INTEGER) AS rank_no, item, lines FROM (
  SELECT item, count(*) AS lines FROM billing_lines WHERE item IS NOT NULL AND item <> '10990' GROUP BY item) ORDER BY lines DESC, item LIMIT 10
