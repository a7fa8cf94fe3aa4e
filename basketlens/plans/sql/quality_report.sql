WITH m AS (
  SELECT sum((txn_id IS NULL)::BIGINT + (item IS NULL)::BIGINT + (date_time IS NULL)::BIGINT + (shop_id IS NULL)::BIGINT
             + (card_id IS NULL)::BIGINT + (price IS NULL OR isnan(price))::BIGINT + (arrived_at IS NULL)::BIGINT) AS miss,
         count(*) AS n,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_lines)) AS dup,
         count(DISTINCT txn_id) + max(CASE WHEN txn_id IS NULL THEN 1 ELSE 0 END) AS txns
  FROM basket_lines),
t AS (SELECT CASE WHEN regexp_full_match(date_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM basket_lines),
r AS (SELECT date_sub('day', min(ts), max(ts)) AS span FROM t)
SELECT 'Missing Values' AS metric, printf('%d (%.2f%%)', miss, 100.0 * miss / (n * 7)) AS value FROM m
UNION ALL SELECT 'Duplicate Records', printf('%d (%.2f%%)', dup, 100.0 * dup / n) FROM m
UNION ALL SELECT 'Date Range', printf('%d days', span) FROM r
UNION ALL SELECT 'Total Transactions', printf('%d', txns) FROM m
