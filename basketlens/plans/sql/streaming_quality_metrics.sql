SELECT count(*) AS lines,
  CAST(sum((txn_id IS NULL)::BIGINT + (item IS NULL)::BIGINT + (date_time IS NULL)::BIGINT + (shop_id IS NULL)::BIGINT
           + (card_id IS NULL)::BIGINT + (price IS NULL OR isnan(price))::BIGINT + (arrived_at IS NULL)::BIGINT) AS BIGINT) AS missing_values,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_lines)) AS BIGINT) AS duplicates,
  CAST(count(DISTINCT txn_id) + max(CASE WHEN txn_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS transactions
FROM basket_lines
