SELECT avg(size) AS avg_items, max(size) AS max_items, min(size) AS min_items
FROM (SELECT txn_id, count(*) AS size FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY txn_id)
