WITH t AS (SELECT *, CASE WHEN regexp_full_match(date_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM basket_lines),
f AS (SELECT txn_id, count(item) AS total_items, count(DISTINCT item) AS unique_items, min(ts) AS first_purchase, max(ts) AS last_purchase
      FROM t WHERE txn_id IS NOT NULL GROUP BY txn_id),
r AS (SELECT *, CASE WHEN epoch_us(last_purchase) - epoch_us(first_purchase) = 0 THEN 1.0
                     ELSE (epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000.0 END AS purchase_frequency FROM f),
x AS (SELECT *, total_items / purchase_frequency AS avg_basket_size FROM r),
s AS (SELECT avg(total_items) AS m1, stddev_pop(total_items) AS s1, avg(unique_items) AS m2, stddev_pop(unique_items) AS s2,
             avg(purchase_frequency) AS m3, stddev_pop(purchase_frequency) AS s3, avg(avg_basket_size) AS m4, stddev_pop(avg_basket_size) AS s4 FROM x)
SELECT txn_id,
  CASE WHEN total_items IS NULL THEN NULL WHEN s1 > 0 THEN (total_items - m1) / s1 ELSE 0.0 END AS z_total_items,
  CASE WHEN unique_items IS NULL THEN NULL WHEN s2 > 0 THEN (unique_items - m2) / s2 ELSE 0.0 END AS z_unique_items,
  CASE WHEN purchase_frequency IS NULL THEN NULL WHEN s3 > 0 THEN (purchase_frequency - m3) / s3 ELSE 0.0 END AS z_purchase_frequency,
  CASE WHEN avg_basket_size IS NULL THEN NULL WHEN s4 > 0 THEN (avg_basket_size - m4) / s4 ELSE 0.0 END AS z_avg_basket_size
FROM x, s
