WITH t AS (SELECT *, CASE WHEN regexp_full_match(date_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM basket_lines),
r AS (SELECT CASE WHEN txn_id IS NULL THEN 'missing_txn'
                  WHEN item IS NULL OR regexp_replace(item, '^\s+|\s+$', '', 'g') = '' THEN 'missing_item'
                  WHEN ts IS NULL THEN 'bad_time' END AS reason FROM t)
SELECT reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY reason
