WITH b AS (SELECT txn_id, count(*) AS size FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY txn_id),
s AS (SELECT avg(size) AS m, stddev_pop(size) AS sd FROM b)
SELECT txn_id, size, (size - m) / sd AS z_score FROM b, s WHERE sd > 0 AND abs(size - m) / sd > 3
