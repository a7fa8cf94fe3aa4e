WITH t AS (SELECT *, CASE WHEN regexp_full_match(date_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM basket_lines),
a AS (SELECT shop_id, count(*) AS lines,
        sum((txn_id IS NULL)::BIGINT + (item IS NULL)::BIGINT + (date_time IS NULL)::BIGINT + (shop_id IS NULL)::BIGINT
            + (card_id IS NULL)::BIGINT + (price IS NULL OR isnan(price))::BIGINT + (arrived_at IS NULL)::BIGINT) AS missing_values,
        count(CASE WHEN date_time IS NOT NULL AND ts IS NULL THEN 1 END) AS bad_times,
        count(DISTINCT txn_id) AS transactions
      FROM t GROUP BY shop_id),
d AS (SELECT shop_id, count(*) AS k FROM (SELECT DISTINCT * FROM basket_lines) GROUP BY shop_id)
SELECT a.shop_id, a.lines, CAST(a.missing_values AS BIGINT) AS missing_values, CAST(a.lines - d.k AS BIGINT) AS duplicates,
       a.bad_times, a.transactions FROM a JOIN d USING (shop_id)
