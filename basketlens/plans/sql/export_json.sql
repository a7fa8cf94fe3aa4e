SELECT txn_id, item, date_time, shop_id, card_id, price, epoch_ms(arrived_at) AS arrived_at_ms FROM basket_lines
