WITH t AS (SELECT *, CASE WHEN regexp_full_match(date_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM basket_lines)
SELECT CAST(ts AS DATE) AS date, count(txn_id) AS sales FROM t WHERE ts IS NOT NULL GROUP BY 1
