WITH t AS (SELECT CASE WHEN regexp_full_match(date_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM basket_lines),
h AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS lines FROM t WHERE ts IS NOT NULL GROUP BY 1),
s AS (SELECT avg(lines) AS m, stddev_pop(lines) AS sd FROM h)
SELECT hour, lines, (lines - m) / sd AS z_score FROM h, s WHERE sd > 0 AND abs(lines - m) / sd > 3
