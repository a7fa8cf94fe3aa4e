SELECT CAST(row_number() OVER (ORDER BY lines DESC, item) AS INTEGER) AS rank, item, lines
FROM (SELECT item, count(*) AS lines FROM basket_lines WHERE item IS NOT NULL GROUP BY item)
ORDER BY lines DESC, item LIMIT 20
