SELECT * FROM basket_lines WHERE txn_id = (SELECT min(txn_id) FROM basket_lines)
