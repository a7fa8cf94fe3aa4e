SELECT DISTINCT txn_id FROM basket_lines
