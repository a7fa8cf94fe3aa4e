WITH v AS (
  SELECT 'txn_id' AS column_name, CAST(txn_id AS DOUBLE) AS x FROM basket_lines
  UNION ALL SELECT 'shop_id', CAST(shop_id AS DOUBLE) FROM basket_lines
  UNION ALL SELECT 'card_id', CAST(card_id AS DOUBLE) FROM basket_lines
  UNION ALL SELECT 'price', CASE WHEN NOT isnan(price) THEN price END FROM basket_lines),
s AS (SELECT column_name, avg(x) AS mean, stddev_pop(x) AS stddev FROM v GROUP BY column_name)
SELECT s.column_name, s.mean, s.stddev,
       CAST(count(CASE WHEN s.stddev > 0 AND abs(v.x - s.mean) / s.stddev > 3 THEN 1 END) AS BIGINT) AS outliers
FROM s JOIN v USING (column_name) GROUP BY s.column_name, s.mean, s.stddev
