SELECT txn_id, coalesce(list_sort(list(item) FILTER (WHERE item IS NOT NULL)), []::VARCHAR[]) AS items
FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY txn_id
