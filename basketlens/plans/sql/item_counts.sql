SELECT item, count(*) AS lines FROM basket_lines WHERE item IS NOT NULL GROUP BY item
