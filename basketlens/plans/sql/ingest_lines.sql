WITH t AS (SELECT *, CASE WHEN regexp_full_match(date_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM basket_lines)
SELECT txn_id, item, ts, shop_id, card_id, price, arrived_at FROM t
WHERE txn_id IS NOT NULL AND item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') <> '' AND ts IS NOT NULL
