SELECT CAST(count(DISTINCT txn_id) + max(CASE WHEN txn_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS transactions FROM basket_lines
