WITH m AS (
  SELECT sum((txn_id IS NULL)::BIGINT + (item IS NULL)::BIGINT + (date_time IS NULL)::BIGINT
           + (shop_id IS NULL)::BIGINT + (card_id IS NULL)::BIGINT + (price IS NULL OR isnan(price))::BIGINT
           + (arrived_at IS NULL)::BIGINT) AS m, count(*) AS n
  FROM basket_lines)
SELECT CAST(coalesce(m, 0) AS BIGINT) AS missing_values,
       CASE WHEN n > 0 THEN 100.0 * m / (n * 7) END AS missing_percentage FROM m
