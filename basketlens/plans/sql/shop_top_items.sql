SELECT shop_id, rank, item, lines FROM (
  SELECT shop_id, item, lines, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY lines DESC, item) AS INTEGER) AS rank
  FROM (SELECT shop_id, item, count(*) AS lines FROM basket_lines WHERE shop_id IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 20
