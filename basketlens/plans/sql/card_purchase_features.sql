WITH t AS (SELECT *, CASE WHEN regexp_full_match(date_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM basket_lines),
f AS (SELECT card_id, count(item) AS total_items, count(DISTINCT item) AS unique_items, min(ts) AS first_purchase, max(ts) AS last_purchase
      FROM t WHERE card_id IS NOT NULL GROUP BY card_id),
r AS (SELECT *, CASE WHEN epoch_us(last_purchase) - epoch_us(first_purchase) = 0 THEN 1.0
                     ELSE (epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000.0 END AS purchase_frequency FROM f)
SELECT *, total_items / purchase_frequency AS avg_basket_size FROM r
