SELECT size, count(*) AS baskets
FROM (SELECT txn_id, count(*) AS size FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY txn_id)
GROUP BY size
