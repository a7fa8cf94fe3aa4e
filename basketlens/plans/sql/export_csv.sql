SELECT txn_id, item, date_time, shop_id, card_id, price, arrived_at FROM basket_lines
